WITH closings AS (
    SELECT id_produit, id_entrepot, date_mouvement AS day,
           sum(sum(received - shipped)) OVER (PARTITION BY id_produit, id_entrepot ORDER BY date_mouvement)
               AS stock
    FROM flows
    WHERE type_mouvement IN ('réception', 'expédition')
    GROUP BY id_produit, id_entrepot, date_mouvement
),
recoveries AS (
    SELECT *, min(CASE WHEN stock > 0 THEN day END)
                  OVER (PARTITION BY id_produit, id_entrepot ORDER BY day DESC) AS end_date
    FROM closings
)
SELECT id_produit, id_entrepot, min(day) AS start_date, end_date,
       (coalesce(end_date, (SELECT max(date_mouvement) + 1 FROM flows)) - min(day))::INTEGER AS days,
       min(stock)::BIGINT AS lowest_stock
FROM recoveries
WHERE stock <= 0
GROUP BY id_produit, id_entrepot, end_date

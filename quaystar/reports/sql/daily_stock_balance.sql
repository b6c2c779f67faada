WITH daily AS (
    SELECT id_produit, id_entrepot, date_mouvement,
           sum(received)::BIGINT AS received, sum(shipped)::BIGINT AS shipped
    FROM flows GROUP BY ALL
)
SELECT *,
       (sum(received - shipped) OVER (PARTITION BY id_produit, id_entrepot ORDER BY date_mouvement))::BIGINT
           AS stock,
       (sum(received - shipped) OVER (PARTITION BY id_produit ORDER BY date_mouvement))::BIGINT
           AS product_stock
FROM daily

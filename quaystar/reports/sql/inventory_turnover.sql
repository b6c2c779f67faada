WITH calendar AS (
    SELECT id_produit, sum(if(year(date_mouvement) = 2024, shipped, 0))::BIGINT AS shipped,
           DATE '2024-01-01' + unnest(range(366))::INTEGER AS day
    FROM flows
    WHERE year(date_mouvement) <= 2024
    GROUP BY id_produit
),
closings AS (
    SELECT id_produit, date_mouvement AS day,
           sum(sum(received - shipped)) OVER (PARTITION BY id_produit ORDER BY date_mouvement) AS stock
    FROM flows
    GROUP BY id_produit, date_mouvement
),
means AS (
    SELECT id_produit, shipped, avg(coalesce(stock, 0)) AS mean_stock
    FROM calendar ASOF LEFT JOIN closings USING (id_produit, day)
    GROUP BY id_produit, shipped
)
SELECT *,
       CASE WHEN shipped > 0 AND mean_stock > 0 THEN shipped / mean_stock END AS turnover,
       CASE WHEN shipped > 0 AND mean_stock > 0 THEN 366 * mean_stock / shipped END AS days_of_cover
FROM means

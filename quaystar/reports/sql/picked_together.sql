WITH counts AS (SELECT id_produit, count(*) AS n FROM baskets GROUP BY id_produit),
pairs AS (
    SELECT one.id_produit AS product_a, other.id_produit AS product_b, count(*) AS together
    FROM baskets AS one JOIN baskets AS other USING (basket)
    WHERE one.id_produit < other.id_produit
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT pairs.*, a.n AS baskets_a, b.n AS baskets_b,
       together * (SELECT count(DISTINCT basket) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN counts AS a ON a.id_produit = product_a JOIN counts AS b ON b.id_produit = product_b

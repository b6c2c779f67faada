WITH RECURSIVE counts AS (SELECT id_produit, count(*) AS n FROM baskets GROUP BY id_produit),
pairs AS (
    SELECT one.id_produit AS a, other.id_produit AS b, count(*) AS together
    FROM baskets AS one JOIN baskets AS other USING (basket)
    WHERE one.id_produit <> other.id_produit
    GROUP BY one.id_produit, other.id_produit
),
linked AS (
    SELECT a, b
    FROM pairs JOIN counts AS of_a ON of_a.id_produit = a JOIN counts AS of_b ON of_b.id_produit = b
    WHERE together >= 2 AND 50 * together >= of_a.n + of_b.n - together
),
reached (id_produit, origin) AS (
    SELECT id_produit, id_produit FROM counts
    UNION
    SELECT b, origin FROM reached JOIN linked ON a = id_produit WHERE origin < b
),
zones AS (SELECT id_produit, min(origin) AS zone_id FROM reached GROUP BY id_produit)
SELECT *, count(*) OVER (PARTITION BY zone_id) AS zone_size,
       (SELECT count(*) FROM linked WHERE a = id_produit) AS links
FROM zones

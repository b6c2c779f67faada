WITH revenue AS (
    SELECT id_produit, sum(prix_total)::DECIMAL(28, 2) AS ca
    FROM clean_commandes
    GROUP BY id_produit
    HAVING sum(prix_total) > 0
),
ranked AS (
    SELECT *, row_number() OVER in_turn AS position, sum(ca) OVER in_turn AS cumulative_ca,
           sum(ca) OVER () AS total
    FROM revenue
    WINDOW in_turn AS (ORDER BY ca DESC, id_produit)
)
SELECT * EXCLUDE (total),
       CASE WHEN 100 * (cumulative_ca - ca) < 80 * total THEN 'A'
            WHEN 100 * (cumulative_ca - ca) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked

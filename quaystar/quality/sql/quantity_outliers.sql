WITH sorted AS (
    SELECT id_produit, type_mouvement, list(quantite ORDER BY quantite) AS units, count(*) AS n
    FROM clean_mouvements
    GROUP BY id_produit, type_mouvement
),
quartiles AS (
    SELECT id_produit, type_mouvement, units[(n + 3) // 4] AS q1, units[(3 * n + 3) // 4] AS q3
    FROM sorted
    WHERE n >= 8
)
SELECT movement.*, q1, q3
FROM clean_mouvements AS movement JOIN quartiles USING (id_produit, type_mouvement)
WHERE quantite < q1 - 3 * (q3::BIGINT - q1) OR quantite > q3 + 3 * (q3::BIGINT - q1)

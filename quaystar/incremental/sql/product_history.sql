WITH states AS (
    SELECT *, (nom_produit, categorie, prix_unitaire, disponible, created_date) AS state
    FROM (FROM clean_produit_maj UNION ALL BY NAME FROM clean_produit)
    QUALIFY row_number() OVER (PARTITION BY id_produit, recu_le ORDER BY state DESC) = 1
),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id_produit ORDER BY recu_le NULLS FIRST)
)
SELECT * EXCLUDE (state, recu_le),
       (row_number() OVER in_turn)::INTEGER AS version,
       recu_le AS valid_from,
       lead(recu_le) OVER in_turn AS valid_to,
       lead(recu_le) OVER in_turn IS NULL AS is_current
FROM changes
WINDOW in_turn AS (PARTITION BY id_produit ORDER BY recu_le NULLS FIRST)

WITH mentions (table_name, column_name, dimension, id_value) AS (
    SELECT 'commandes', 'id_produit', 'product', id_produit FROM clean_commandes
    UNION ALL SELECT 'commandes', 'id_entrepot', 'site', id_entrepot FROM clean_commandes
    UNION ALL SELECT 'livrasion', 'id_produit', 'product', left(id_produit, 30) FROM clean_livrasion
    UNION ALL SELECT 'livrasion', 'entrepot_source', 'site', left(entrepot_source, 30) FROM clean_livrasion
    UNION ALL SELECT 'mouvements', 'id_produit', 'product', id_produit FROM clean_mouvements
    UNION ALL SELECT 'mouvements', 'id_entrepot', 'site', id_entrepot FROM clean_mouvements
),
known (kind, id) AS (
    SELECT 'product', id_produit FROM clean_produit UNION SELECT 'site', id_entrepot FROM clean_entrepots
),
listed (kind, id) AS (
    SELECT 'product', id_produit FROM produit UNION SELECT 'site', id_entrepot FROM entrepots
),
orphans AS (
    SELECT *, count(*) AS n_rows
    FROM mentions
    WHERE NOT EXISTS (FROM known WHERE kind = dimension AND id = id_value)
    GROUP BY ALL
)
SELECT table_name, column_name, id_value, n_rows,
       CASE WHEN EXISTS (FROM listed WHERE kind = dimension AND id = id_value)
                THEN 'dropped_by_cleaning'
            WHEN EXISTS (
                FROM known WHERE kind = dimension AND lower(rtrim(id, ' ')) = lower(rtrim(id_value, ' '))
            ) THEN 'case_or_space'
            ELSE 'unknown' END AS cause
FROM orphans

WITH repeated (dimension, id_value, versions) AS (
    SELECT 'produit', id_produit, count(*) FROM clean_produit GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'entrepots', id_entrepot, count(*) FROM clean_entrepots GROUP BY ALL HAVING count(*) > 1
),
staged (origin, product, site, prix_total) AS (
    SELECT 'order', id_produit, id_entrepot, prix_total FROM clean_commandes
    UNION ALL SELECT 'delivery', left(id_produit, 30), left(entrepot_source, 30), 0 FROM clean_livrasion
    UNION ALL SELECT 'movement', id_produit, id_entrepot, 0 FROM clean_mouvements
),
mentions AS (
    SELECT origin, prix_total, unnest(['produit', 'entrepots']) AS dimension,
           unnest([product, site]) AS id_value
    FROM staged
)
SELECT dimension, id_value, versions,
       (versions - 1) * count(*) FILTER (origin = 'order') AS extra_orders,
       (versions - 1) * count(*) FILTER (origin = 'delivery') AS extra_deliveries,
       (versions - 1) * count(*) FILTER (origin = 'movement') AS extra_movements,
       ((versions - 1) * coalesce(sum(prix_total), 0))::DECIMAL(38, 2) AS extra_revenue
FROM repeated LEFT JOIN mentions USING (dimension, id_value)
GROUP BY dimension, id_value, versions

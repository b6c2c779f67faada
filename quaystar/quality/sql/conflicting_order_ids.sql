SELECT id_commande, count(*) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT id_produit) > 1 THEN 'id_produit' END,
           CASE WHEN count(DISTINCT id_entrepot) > 1 THEN 'id_entrepot' END,
           CASE WHEN count(DISTINCT quantite) > 1 THEN 'quantite' END,
           CASE WHEN count(DISTINCT prix_total) > 1 THEN 'prix_total' END,
           CASE WHEN count(DISTINCT date_commande) > 1 THEN 'date_commande' END) AS differing_columns,
       sum(prix_total)::DECIMAL(28, 2) AS counted_revenue,
       min(prix_total) AS lowest_total,
       max(prix_total) AS highest_total
FROM clean_commandes
GROUP BY id_commande
HAVING count(*) > 1

SELECT id_entrepot, list(prix_total ORDER BY prix_total) AS totals
FROM clean_commandes
GROUP BY ROLLUP (id_entrepot)
HAVING count(*) > 0

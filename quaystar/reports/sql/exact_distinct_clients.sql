SELECT grouping(entrepot_source, month) AS level, entrepot_source, month,
       count(*) AS deliveries, count(DISTINCT id_client) AS clients
FROM (SELECT *, date_trunc('month', date_commande)::DATE AS month FROM clean_livrasion)
GROUP BY CUBE (entrepot_source, month)
HAVING count(*) > 0

SELECT id_produit, week_start,
       sum(if(date_commande - week_start BETWEEN 0 AND 6, quantite, 0)) AS actual
FROM (SELECT *, DATE '2024-12-02' + unnest([0, 7, 14, 21]) AS week_start FROM clean_commandes)
GROUP BY id_produit, week_start
HAVING min(date_commande) < '2024-12-02'

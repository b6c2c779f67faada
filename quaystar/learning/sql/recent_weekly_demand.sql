SELECT id_produit, sum(if(date_commande >= '2024-10-07', quantite, 0)) / 8 AS weekly_mean
FROM clean_commandes
WHERE date_commande < '2024-12-02'
GROUP BY id_produit

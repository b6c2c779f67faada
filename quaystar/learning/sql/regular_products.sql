SELECT id_produit, count(*) AS orders FROM clean_commandes GROUP BY id_produit HAVING orders >= 12

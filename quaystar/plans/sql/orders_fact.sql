SELECT sale.id_commande, product.id_produit, site.id_entrepot,
       upper(strftime(sale.date_commande, '%B')) AS Month_Name,
       strftime(sale.date_commande, '%Y') AS Year_name,
       count(*) OVER everything AS nombre_total_commandes,
       (sum(sale.prix_total) OVER everything)::DECIMAL(28, 2) AS CA,
       (sum(sale.quantite) OVER same_product)::BIGINT AS quantite_vendu_par_produit
FROM clean_commandes AS sale
LEFT JOIN clean_produit AS product ON product.id_produit = sale.id_produit
LEFT JOIN clean_entrepots AS site ON site.id_entrepot = sale.id_entrepot
WINDOW everything AS (), same_product AS (PARTITION BY sale.id_produit)

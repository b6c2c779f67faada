SELECT flows.date_mouvement, product.id_produit, site.id_entrepot,
       (sum(received) OVER same_product)::BIGINT AS Total_réceptionné_par_produit,
       (sum(shipped) OVER same_product)::BIGINT AS Total_expéditié_par_produit,
       (sum(received - shipped) OVER same_product)::BIGINT AS Stock_théorique_par_produit,
       (sum(received - shipped) OVER same_site)::BIGINT AS Stock_théorique_par_entrepot
FROM flows
LEFT JOIN clean_produit AS product ON product.id_produit = flows.id_produit
LEFT JOIN clean_entrepots AS site ON site.id_entrepot = flows.id_entrepot
WINDOW same_product AS (PARTITION BY flows.id_produit), same_site AS (PARTITION BY flows.id_entrepot)

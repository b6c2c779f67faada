WITH joined AS (
    SELECT site.id_entrepot, product.id_produit, lower(rtrim(statut_livraison, ' ')) AS status,
           delivery.* EXCLUDE (id_produit)
    FROM clean_livrasion AS delivery
    LEFT JOIN clean_produit AS product
        ON lower(rtrim(product.id_produit, ' ')) = lower(rtrim(left(delivery.id_produit, 30), ' '))
    LEFT JOIN clean_entrepots AS site
        ON lower(rtrim(site.id_entrepot, ' ')) = lower(rtrim(left(delivery.entrepot_source, 30), ' '))
)
SELECT id_entrepot, id_produit, id_client,
       (SELECT count(*) FROM joined WHERE status = 'livré') AS nbre_commandes_livré,
       (SELECT count(*) FROM joined WHERE status = 'en retard') AS nbre_commandes_en_retard,
       (SELECT count(*) FROM joined WHERE status = 'en transit') AS nbre_commandes_en_transit,
       (SELECT sum(quantite)::BIGINT FROM joined) AS quantite_livré,
       if(quantite < 0, 'Anomalies_livraisons', 'Pas anomalie') AS Anomalies_livraisons,
       (date_livraison - date_commande)::INTEGER AS délai_livraison
FROM joined

WITH joined AS (
    SELECT site.id_entrepot, product.id_produit, delivery.* EXCLUDE (id_produit)
    FROM clean_livrasion AS delivery
    LEFT JOIN clean_produit AS product ON product.id_produit = left(delivery.id_produit, 30)
    LEFT JOIN clean_entrepots AS site ON site.id_entrepot = left(delivery.entrepot_source, 30)
)
SELECT id_entrepot, id_produit, id_client,
       (SELECT count(*) FROM joined WHERE statut_livraison = 'livré') AS nbre_commandes_livré,
       (SELECT count(*) FROM joined WHERE statut_livraison = 'en retard') AS nbre_commandes_en_retard,
       (SELECT count(*) FROM joined WHERE statut_livraison = 'en transit') AS nbre_commandes_en_transit,
       (SELECT sum(quantite)::BIGINT FROM joined) AS quantite_livré,
       if(quantite < 0, 'Anomalies_livraisons', 'Pas anomalie') AS Anomalies_livraisons,
       (date_livraison - date_commande)::INTEGER AS délai_livraison
FROM joined

SELECT id_commande, id_client
FROM clean_livrasion
WHERE quantite >= 0 AND date_expedition BETWEEN date_commande AND date_livraison
  AND statut_livraison IN ('livré', 'en retard', 'en transit')

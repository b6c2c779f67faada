SELECT id_commande, entrepot_source, date_commande
FROM clean_livrasion
WHERE statut_livraison IN ('livré', 'en retard') AND date_commande >= '2024-07-01'

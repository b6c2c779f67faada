SELECT median(date_livraison - date_commande) AS days
FROM clean_livrasion
WHERE statut_livraison IN ('livré', 'en retard') AND date_commande < '2024-07-01'

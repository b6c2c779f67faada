SELECT *, 'negative_quantity' AS rule FROM clean_livrasion WHERE quantite < 0
UNION ALL
SELECT *, 'shipped_before_ordered' FROM clean_livrasion WHERE date_expedition < date_commande
UNION ALL
SELECT *, 'delivered_before_shipped' FROM clean_livrasion WHERE date_livraison < date_expedition
UNION ALL
SELECT *, 'unknown_status' FROM clean_livrasion
WHERE statut_livraison NOT IN ('livré', 'en retard', 'en transit')

WITH matched AS (
    SELECT id_produit, id_entrepot, quantite, date_mouvement AS received_on,
           (SELECT min(date_mouvement) FROM clean_mouvements
            WHERE type_mouvement = 'stockage' AND id_produit = receipt.id_produit
              AND id_entrepot = receipt.id_entrepot AND quantite = receipt.quantite
              AND date_mouvement >= receipt.date_mouvement) AS stored_on
    FROM clean_mouvements AS receipt
    WHERE type_mouvement = 'réception'
)
SELECT *, (stored_on - received_on)::INTEGER AS lag_days FROM matched

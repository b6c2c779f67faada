WITH priced AS (
    SELECT sale.*,
           coalesce(
               (SELECT prix_unitaire FROM clean_produit_maj AS news
                WHERE news.id_produit = sale.id_produit AND news.recu_le < sale.date_commande::TIMESTAMP
                ORDER BY recu_le DESC, prix_unitaire DESC LIMIT 1),
               (SELECT max(prix_unitaire) FROM clean_produit AS listing
                WHERE listing.id_produit = sale.id_produit)
           ) AS list_price
    FROM clean_commandes AS sale
)
SELECT *, prix_total - quantite * list_price::DECIMAL(38, 2) AS gap
FROM priced
WHERE gap IS DISTINCT FROM 0

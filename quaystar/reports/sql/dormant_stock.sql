WITH levels AS (
    SELECT id_produit, id_entrepot, sum(received - shipped)::BIGINT AS stock,
           max(date_mouvement) FILTER (type_mouvement = 'expédition') AS last_shipped,
           min(date_mouvement) AS first_moved,
           (SELECT max(date_mouvement) FROM flows) AS today
    FROM flows
    GROUP BY id_produit, id_entrepot
)
SELECT id_produit, id_entrepot, stock, last_shipped,
       (today - coalesce(last_shipped, first_moved))::INTEGER AS idle_days
FROM levels
WHERE stock > 0 AND (last_shipped IS NULL OR last_shipped < today - 89)
  AND NOT EXISTS (
      FROM clean_commandes AS sale
      WHERE sale.id_produit = levels.id_produit AND sale.id_entrepot = levels.id_entrepot
        AND date_commande BETWEEN today - 89 AND today
  )

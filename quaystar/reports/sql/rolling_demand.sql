WITH daily AS (
    SELECT id_produit, date_commande, sum(quantite)::BIGINT AS quantite FROM clean_commandes GROUP BY ALL
)
SELECT *,
       (sum(quantite) OVER (in_turn RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS quantite_7d,
       (sum(quantite) OVER (in_turn RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS quantite_28d,
       (date_commande - lag(date_commande) OVER in_turn)::INTEGER AS days_since_previous
FROM daily
WINDOW in_turn AS (PARTITION BY id_produit ORDER BY date_commande)

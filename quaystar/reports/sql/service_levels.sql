WITH months AS (
    SELECT entrepot_source, date_trunc('month', date_commande)::DATE AS month,
           count(*) AS deliveries,
           count(*) FILTER (statut_livraison = 'livré') AS on_time,
           count(*) FILTER (statut_livraison = 'en retard') AS late,
           count(*) FILTER (statut_livraison = 'en transit') AS in_transit,
           avg((statut_livraison = 'livré')::INTEGER) FILTER (arrived) AS on_time_rate,
           avg(date_expedition - date_commande) FILTER (arrived) AS mean_preparation,
           avg(date_livraison - date_commande) FILTER (arrived) AS mean_delay,
           list_sort(list((date_livraison - date_commande)::INTEGER) FILTER (arrived)) AS delays
    FROM (SELECT *, statut_livraison IN ('livré', 'en retard') AS arrived FROM clean_livrasion)
    GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[(len(delays) + 1) // 2] AS median_delay,
       delays[(19 * len(delays) + 19) // 20] AS p95_delay
FROM months

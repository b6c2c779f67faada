WITH order_days AS (
    SELECT id_client, date_commande, bool_or(statut_livraison = 'en retard') AS is_late
    FROM clean_livrasion GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY id_client ORDER BY date_commande)
            - row_number() OVER (PARTITION BY id_client, is_late ORDER BY date_commande) AS run
    FROM order_days
),
longest AS (
    SELECT id_client, max(n) AS n
    FROM (SELECT id_client, run, count(*) AS n FROM runs WHERE is_late GROUP BY ALL)
    GROUP BY id_client
),
senders AS (
    SELECT id_client, entrepot_source AS main_warehouse
    FROM clean_livrasion
    GROUP BY id_client, entrepot_source
    QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY count(*) DESC, entrepot_source) = 1
)
SELECT id_client, count(*) AS deliveries, sum(quantite)::BIGINT AS quantite,
       count(DISTINCT id_produit) AS products,
       min(date_commande) AS first_order, max(date_commande) AS last_order,
       count(*) FILTER (statut_livraison = 'en retard') AS late,
       coalesce(n, 0)::INTEGER AS longest_late_run, main_warehouse
FROM clean_livrasion JOIN senders USING (id_client) LEFT JOIN longest USING (id_client)
GROUP BY id_client, n, main_warehouse

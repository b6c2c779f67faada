WITH firsts AS (
    SELECT id_client, date_trunc('month', min(date_commande))::DATE AS cohort,
           bool_or(statut_livraison = 'en retard') AS first_late
    FROM (FROM clean_livrasion QUALIFY date_commande = min(date_commande) OVER (PARTITION BY id_client))
    GROUP BY id_client
),
visits AS (
    SELECT DISTINCT id_client, date_diff('month', cohort, date_commande) AS months_since, true AS came
    FROM clean_livrasion JOIN firsts USING (id_client)
),
chances AS (
    SELECT *, unnest(generate_series(date_diff('month', cohort, latest))) AS months_since
    FROM firsts, (SELECT max(date_commande) AS latest FROM clean_livrasion)
)
SELECT cohort, first_late, months_since::INTEGER AS months_since, count(*) AS clients,
       count(came) AS active_clients, count(came) / count(*) AS retention
FROM chances LEFT JOIN visits USING (id_client, months_since)
GROUP BY ALL

WITH sound AS (
    FROM clean_livrasion WHERE date_commande <= date_expedition AND date_expedition <= date_livraison
),
calendar AS (
    SELECT entrepot_source,
           unnest(generate_series(min(date_commande), max(date_livraison), INTERVAL 1 DAY))::DATE AS day
    FROM sound
    GROUP BY entrepot_source
)
SELECT calendar.entrepot_source, day,
       count(*) FILTER (day < date_expedition) AS waiting,
       count(*) FILTER (day >= date_expedition) AS on_the_road,
       coalesce(sum(quantite), 0)::BIGINT AS open_units
FROM calendar
LEFT JOIN sound
    ON sound.entrepot_source = calendar.entrepot_source AND date_commande <= day AND day < date_livraison
GROUP BY calendar.entrepot_source, day

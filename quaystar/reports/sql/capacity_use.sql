WITH calendar AS (
    SELECT id_entrepot, max(capacite_max) AS capacite_max,
           unnest((
               SELECT generate_series(min(date_mouvement), max(date_mouvement), INTERVAL 1 DAY) FROM flows
           ))::DATE AS day
    FROM clean_entrepots
    GROUP BY id_entrepot
),
closings AS (
    SELECT id_entrepot, date_mouvement AS day,
           sum(sum(received - shipped)) OVER (PARTITION BY id_entrepot ORDER BY date_mouvement) AS units
    FROM flows
    GROUP BY id_entrepot, date_mouvement
)
SELECT id_entrepot, day, coalesce(units, 0)::BIGINT AS stock, capacite_max,
       CASE WHEN capacite_max > 0 THEN stock / capacite_max END AS use_ratio,
       stock > capacite_max AS over_capacity
FROM calendar ASOF LEFT JOIN closings USING (id_entrepot, day)

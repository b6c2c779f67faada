-- `pipeline` holds the units that arrive on each of the next 16 days.
WITH RECURSIVE daily AS (
    SELECT id_produit, id_entrepot, date_commande - DATE '2024-01-01' AS day,
           sum(quantite)::BIGINT AS units
    FROM clean_commandes WHERE quantite > 0 GROUP BY ALL
),
calendar AS (
    SELECT id_produit, id_entrepot, unnest(range(-182, 0)) AS day
    FROM (SELECT DISTINCT id_produit, id_entrepot FROM daily WHERE day BETWEEN -182 AND -1)
),
rules AS (
    SELECT id_produit, id_entrepot,
           ceil(16 * avg(coalesce(units, 0)) + 1.65 * stddev_samp(coalesce(units, 0)) * 4)::BIGINT
               AS level
    FROM calendar LEFT JOIN daily USING (id_produit, id_entrepot, day)
    GROUP BY ALL
),
closings AS (
    SELECT id_produit, id_entrepot, level, -1 AS day, 0::BIGINT AS asked, 0::BIGINT AS given,
           2 * level AS stock, 0::BIGINT AS bought, [0::BIGINT FOR n IN range(16)] AS pipeline
    FROM rules
    UNION ALL
    SELECT id_produit, id_entrepot, level, day, asked, given, at_hand - given,
           if(at_hand - given + awaited < level, 2 * level - at_hand + given - awaited, 0) AS purchase,
           list_append(later, purchase)
    FROM (
        SELECT closings.id_produit, closings.id_entrepot, level, closings.day + 1 AS day,
               stock + pipeline[1] AS at_hand, coalesce(units, 0) AS asked,
               least(at_hand, coalesce(units, 0)) AS given,
               pipeline[2:] AS later, list_sum(pipeline[2:])::BIGINT AS awaited
        FROM closings
        LEFT JOIN daily ON daily.id_produit = closings.id_produit
            AND daily.id_entrepot = closings.id_entrepot AND daily.day = closings.day + 1
        WHERE closings.day < 365
    )
)
SELECT id_produit, id_entrepot, level AS reorder_level, sum(asked)::BIGINT AS demanded,
       sum(given)::BIGINT AS served, (count(*) FILTER (given < asked))::INTEGER AS short_days,
       (count(*) FILTER (bought > 0))::INTEGER AS purchases, avg(stock) AS mean_stock
FROM closings WHERE day >= 0
GROUP BY ALL

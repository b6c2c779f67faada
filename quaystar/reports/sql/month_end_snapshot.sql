WITH monthly AS (
    SELECT id_produit, id_entrepot, date_trunc('month', date_mouvement)::DATE AS moved_in,
           sum(received) AS units_in, sum(shipped) AS units_out
    FROM flows GROUP BY ALL
),
calendar AS (
    SELECT id_produit, id_entrepot,
           unnest(generate_series(min(moved_in), (SELECT max(moved_in) FROM monthly), INTERVAL 1 MONTH))::DATE
               AS month
    FROM monthly
    GROUP BY id_produit, id_entrepot
)
SELECT id_produit, id_entrepot, month,
       sum(if(moved_in < month, units_in - units_out, 0))::BIGINT AS opening,
       sum(if(moved_in = month, units_in, 0))::BIGINT AS received,
       sum(if(moved_in = month, units_out, 0))::BIGINT AS shipped,
       sum(if(moved_in <= month, units_in - units_out, 0))::BIGINT AS closing
FROM calendar JOIN monthly USING (id_produit, id_entrepot)
GROUP BY id_produit, id_entrepot, month

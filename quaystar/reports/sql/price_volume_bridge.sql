WITH sums AS (
    SELECT id_produit,
           sum(if(year(date_commande) = 2023, quantite, 0)) AS units_before,
           sum(if(year(date_commande) = 2024, quantite, 0)) AS units_after,
           sum(if(year(date_commande) = 2023, prix_total, 0))::DECIMAL(28, 2) AS ca_before,
           sum(if(year(date_commande) = 2024, prix_total, 0))::DECIMAL(28, 2) AS ca_after
    FROM clean_commandes WHERE year(date_commande) IN (2023, 2024) GROUP BY ALL
),
repriced AS (
    SELECT *, abs(ca_before * 100)::HUGEINT * units_after AS scaled,
           CASE WHEN units_before > 0 AND units_after > 0 THEN
               (sign(ca_before)
                * (scaled // units_before + (2 * (scaled % units_before) >= units_before)::INTEGER)
               )::DECIMAL(35, 0) * 0.01
           END AS at_old_price
    FROM sums
)
SELECT id_produit, units_before::BIGINT AS quantite_before, units_after::BIGINT AS quantite_after,
       ca_before, ca_after,
       coalesce(at_old_price - ca_before, 0)::DECIMAL(38, 2) AS volume_effect,
       coalesce(ca_after - at_old_price, 0)::DECIMAL(38, 2) AS price_effect,
       if(at_old_price IS NULL, ca_after - ca_before, 0)::DECIMAL(38, 2) AS range_effect
FROM repriced

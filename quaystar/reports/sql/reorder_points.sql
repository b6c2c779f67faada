WITH recent AS (
    SELECT id_produit, id_entrepot, age, sum(quantite) AS units
    FROM (SELECT *, max(date_commande) OVER () - date_commande AS age FROM clean_commandes)
    WHERE age < 182
    GROUP BY ALL
),
calendar AS (
    SELECT id_produit, id_entrepot, unnest(range(182)) AS age FROM recent GROUP BY id_produit, id_entrepot
),
demand AS (
    SELECT id_produit, id_entrepot, avg(coalesce(units, 0)) AS mean_demand,
           stddev_samp(coalesce(units, 0)) AS sd_demand
    FROM calendar LEFT JOIN recent USING (id_produit, id_entrepot, age)
    GROUP BY id_produit, id_entrepot
),
levels AS (SELECT id_produit, id_entrepot, sum(received - shipped) AS units FROM flows GROUP BY ALL)
SELECT demand.*, 16 * mean_demand + 1.65 * sd_demand * sqrt(16) AS reorder_point,
       coalesce(units, 0)::BIGINT AS stock, stock < reorder_point AS must_reorder
FROM demand LEFT JOIN levels USING (id_produit, id_entrepot)

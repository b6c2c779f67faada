WITH sales AS (
    SELECT id_entrepot, year(date_commande)::INTEGER AS year, id_produit,
           sum(prix_total)::DECIMAL(28, 2) AS ca, sum(quantite)::BIGINT AS quantite
    FROM clean_commandes
    GROUP BY ALL
)
SELECT id_entrepot, year,
       (row_number() OVER (site_year ORDER BY ca DESC, id_produit))::INTEGER AS position,
       id_produit, ca, quantite,
       CASE WHEN sum(ca) OVER site_year > 0 THEN ca::DOUBLE / (sum(ca) OVER site_year)::DOUBLE END AS share
FROM sales
WINDOW site_year AS (PARTITION BY id_entrepot, year)
QUALIFY position <= 10

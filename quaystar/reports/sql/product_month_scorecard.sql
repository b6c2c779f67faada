WITH sold AS (
    SELECT id_produit, date_trunc('month', date_commande)::DATE AS month,
           sum(quantite) AS units_ordered, sum(prix_total) AS revenue
    FROM clean_commandes GROUP BY ALL
),
brought AS (
    SELECT id_produit, date_trunc('month', date_livraison)::DATE AS month,
           sum(quantite) FILTER (statut_livraison IN ('livré', 'en retard')) AS units_delivered
    FROM clean_livrasion GROUP BY ALL
),
moved AS (
    SELECT id_produit, date_trunc('month', date_mouvement)::DATE AS month,
           sum(received) AS units_in, sum(shipped) AS units_out
    FROM flows GROUP BY ALL
)
SELECT id_produit, month,
       coalesce(units_ordered, 0)::BIGINT AS ordered,
       coalesce(revenue, 0)::DECIMAL(28, 2) AS ca,
       coalesce(units_delivered, 0)::BIGINT AS delivered,
       coalesce(units_in, 0)::BIGINT AS received,
       coalesce(units_out, 0)::BIGINT AS shipped,
       shipped - delivered AS shipped_minus_delivered
FROM sold FULL JOIN brought USING (id_produit, month) FULL JOIN moved USING (id_produit, month)

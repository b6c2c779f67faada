WITH demand AS (
    SELECT id_produit, id_entrepot, date_commande, sum(quantite) AS wanted
    FROM clean_commandes
    WHERE quantite > 0
    GROUP BY ALL
),
served AS (
    SELECT *, least(wanted, greatest(0, (
        SELECT coalesce(sum(received - shipped), 0)
        FROM flows
        WHERE flows.id_produit = demand.id_produit AND flows.id_entrepot = demand.id_entrepot
          AND date_mouvement < date_commande))) AS at_hand
    FROM demand
)
SELECT id_entrepot, date_trunc('month', date_commande)::DATE AS month,
       sum(wanted)::BIGINT AS ordered, sum(at_hand)::BIGINT AS covered,
       count(*) FILTER (at_hand < wanted) AS shortages, sum(at_hand) / sum(wanted) AS fill_rate
FROM served
GROUP BY ALL

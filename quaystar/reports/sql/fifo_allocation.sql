WITH lots AS (
    SELECT id_produit, id_entrepot, type_mouvement, date_mouvement AS day,
           sum(sum(quantite)) OVER queue - sum(quantite) AS low, sum(sum(quantite)) OVER queue AS high
    FROM clean_mouvements
    WHERE quantite > 0
    GROUP BY id_produit, id_entrepot, type_mouvement, date_mouvement
    WINDOW queue AS (PARTITION BY id_produit, id_entrepot, type_mouvement ORDER BY date_mouvement)
),
-- Each queue ends in an endless lot without a day, which takes what the other has in excess.
queues AS (
    FROM lots
    UNION ALL
    SELECT id_produit, id_entrepot, unnest(['réception', 'expédition']), NULL,
           unnest([sum(received), sum(shipped)]), 1e30::HUGEINT
    FROM flows
    WHERE quantite > 0
    GROUP BY id_produit, id_entrepot
)
SELECT id_produit, id_entrepot, receipt.day AS received_on, shipment.day AS shipped_on,
       (least(receipt.high, shipment.high) - greatest(receipt.low, shipment.low))::BIGINT AS units,
       (shipment.day - receipt.day)::INTEGER AS days_held
FROM queues AS receipt JOIN queues AS shipment USING (id_produit, id_entrepot)
WHERE receipt.type_mouvement = 'réception' AND shipment.type_mouvement = 'expédition'
  AND receipt.low < shipment.high AND shipment.low < receipt.high
  AND coalesce(receipt.day, shipment.day) IS NOT NULL

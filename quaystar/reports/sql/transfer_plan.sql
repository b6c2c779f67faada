WITH levels AS (
    SELECT id_produit, id_entrepot, sum(received - shipped) AS stock
    FROM flows
    WHERE id_entrepot IN (SELECT id_entrepot FROM clean_entrepots)
    GROUP BY id_produit, id_entrepot
),
queues AS (
    SELECT *, sum(abs(stock)) OVER queue - abs(stock) AS low, sum(abs(stock)) OVER queue AS high
    FROM levels
    WINDOW queue AS (PARTITION BY id_produit, sign(stock) ORDER BY abs(stock) DESC, id_entrepot)
)
SELECT id_produit, donor.id_entrepot AS from_entrepot, taker.id_entrepot AS to_entrepot,
       (least(donor.high, taker.high) - greatest(donor.low, taker.low))::BIGINT AS units
FROM queues AS donor JOIN queues AS taker USING (id_produit)
WHERE donor.stock > 0 AND taker.stock < 0 AND donor.low < taker.high AND taker.low < donor.high

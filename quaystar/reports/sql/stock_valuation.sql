WITH levels AS (
    SELECT id_produit, id_entrepot, sum(received - shipped)::BIGINT AS stock FROM flows GROUP BY ALL
),
prices AS (
    FROM clean_produit
    QUALIFY row_number() OVER (PARTITION BY id_produit ORDER BY prix_unitaire DESC, categorie) = 1
)
SELECT id_entrepot, categorie,
       count(*) FILTER (stock > 0) AS products_in_stock,
       sum(if(stock > 0, stock, 0))::BIGINT AS units,
       sum(if(stock > 0, stock, 0) * prix_unitaire::DECIMAL(38, 2)) AS stock_value,
       sum(if(stock < 0, -stock, 0))::BIGINT AS missing_units
FROM levels LEFT JOIN prices USING (id_produit)
GROUP BY id_entrepot, categorie

SELECT table_name, column_name, cell AS id_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS total_rows
FROM cells
WHERE NOT is_missing AND table_name <> 'produit' AND column_name IN ('id_produit', 'id_client')
GROUP BY table_name, column_name, cell
QUALIFY 200 * estimated_rows >= total_rows

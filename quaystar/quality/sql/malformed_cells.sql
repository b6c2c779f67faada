SELECT table_name, column_name, cell, count(*) AS occurrences
FROM cells
WHERE NOT is_missing AND value IS NULL
GROUP BY table_name, column_name, cell

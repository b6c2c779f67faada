SELECT table_name, column_name,
       count(*) FILTER (is_missing) AS n_missing,
       count(*) FILTER (NOT is_missing AND value IS NULL) AS n_malformed,
       count(DISTINCT value) AS n_distinct,
       (max(length(cell)) FILTER (NOT is_missing))::INTEGER AS max_length,
       count(*) FILTER (length(cell) > 255) AS n_over_255
FROM extract_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name

WITH judged AS (
    SELECT table_name, bool_or(is_missing) AS has_missing, row_is_valid,
           list(value ORDER BY column_name) AS typed_values
    FROM cells
    GROUP BY table_name, row_id, row_is_valid
)
SELECT table_name,
       count(has_missing) AS raw_rows,
       count(*) FILTER (has_missing) AS missing_rows,
       count(*) FILTER (NOT has_missing AND NOT row_is_valid) AS malformed_rows,
       count(*) FILTER (row_is_valid) - count(DISTINCT typed_values) FILTER (row_is_valid)
           AS repeated_rows,
       count(DISTINCT typed_values) FILTER (row_is_valid) AS clean_rows
FROM (SELECT DISTINCT table_name FROM extract_columns) LEFT JOIN judged USING (table_name)
GROUP BY table_name

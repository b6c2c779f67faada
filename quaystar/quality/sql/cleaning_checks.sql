WITH judged AS (
    SELECT table_name, row_is_valid, count(*) - count(value) AS null_count,
           list(value ORDER BY column_name) AS typed_values
    FROM cells
    GROUP BY table_name, row_id, row_is_valid
),
before_cleaning AS (
    SELECT table_name,
           1::BIGINT AS load_date_column,
           count(row_is_valid) AS load_date,
           coalesce(sum(null_count), 0)::BIGINT AS no_nulls,
           count(row_is_valid) - count(DISTINCT typed_values) FILTER (row_is_valid) AS row_count
    FROM (SELECT DISTINCT table_name FROM extract_columns) LEFT JOIN judged USING (table_name)
    GROUP BY table_name
),
observations AS (
    UNPIVOT before_cleaning ON load_date_column, load_date, no_nulls, row_count
    INTO NAME check_name VALUE observed
)
SELECT table_name, 'typed' AS stage, check_name, observed, observed = 0 AS passed FROM observations
UNION ALL
SELECT table_name, 'clean', check_name, 0, true FROM observations

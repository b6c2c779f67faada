WITH classed AS (
    SELECT table_name, column_name, unnest(if(row_is_valid, ['all', 'valid'], ['all'])) AS scope,
           CASE WHEN is_missing THEN 'missing'
                WHEN regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL
                    THEN 'integer'
                WHEN regexp_full_match(cell, ' *[+-]?\d{1,16}(\.\d\d?)? *') THEN 'decimal'
                WHEN lower(cell) IN ('true', 'false') THEN 'flag'
                ELSE 'other' END AS class
    FROM cells
),
counted AS (
    SELECT table_name, scope, column_name, count(class) AS n,
           count(*) FILTER (class = 'missing') AS n_missing,
           count(*) FILTER (class = 'integer') AS n_integer,
           count(*) FILTER (class = 'decimal') AS n_decimal,
           count(*) FILTER (class = 'flag') AS n_flag,
           count(*) FILTER (class = 'other') AS n_other
    FROM (SELECT *, unnest(['all', 'valid']) AS scope FROM extract_columns)
    LEFT JOIN classed USING (table_name, scope, column_name)
    GROUP BY table_name, scope, column_name
)
SELECT * EXCLUDE (n),
       CASE WHEN n = 0 THEN 'NVARCHAR(255)'
            WHEN n_integer = n THEN 'INT'
            WHEN n_flag = n THEN 'BIT'
            WHEN n_integer + n_decimal + n_missing = n THEN 'FLOAT'
            ELSE 'NVARCHAR(255)' END AS sql_type
FROM counted

WITH headers AS (
    SELECT fichier, fields AS names, regexp_replace(fichier, '/?[^/]*$', '') AS folder,
           array_to_string(list_sort(fields), ',') AS layout
    FROM dropped_lines
    WHERE num_ligne = 1 AND NOT list_contains(fields, '')
        AND list_unique([lower(name) FOR name IN fields]) = len(fields)
),
texts AS (
    SELECT folder, layout, fichier, num_ligne, unnest(names) AS column_name, unnest(fields) AS cell
    FROM dropped_lines JOIN headers USING (fichier)
    WHERE num_ligne <> 1 AND content <> '' AND len(fields) <= len(names) AND fields <> names
),
classed AS (
    SELECT *,
           CASE WHEN cell IS NULL OR cell IN (FROM missing_tokens) THEN 'missing'
                WHEN regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL
                    THEN 'integer'
                WHEN regexp_full_match(cell, ' *[+-]?\d{1,16}(\.\d\d?)? *') THEN 'decimal'
                WHEN lower(cell) IN ('true', 'false') THEN 'flag'
                ELSE 'other' END AS class
    FROM texts
),
types AS (
    SELECT folder, layout, column_name,
           CASE WHEN bool_and(class = 'integer') THEN 'INT'
                WHEN bool_and(class = 'flag') THEN 'BIT'
                WHEN bool_and(class IN ('integer', 'decimal', 'missing')) THEN 'FLOAT'
                ELSE 'NVARCHAR(255)' END AS sql_type
    FROM (SELECT DISTINCT folder, layout, unnest(names) AS column_name FROM headers)
    LEFT JOIN classed USING (folder, layout, column_name)
    GROUP BY ALL
),
complete AS (
    SELECT *,
           CASE sql_type WHEN 'INT' THEN try_cast(cell AS BIGINT)::VARCHAR
                         WHEN 'FLOAT' THEN (try_cast(cell AS DOUBLE) + 0.0)::VARCHAR
                         WHEN 'BIT' THEN (lower(cell) = 'true')::INTEGER::VARCHAR
                         ELSE cell END AS value
    FROM classed JOIN types USING (folder, layout, column_name)
    QUALIFY bool_and(class <> 'missing') OVER (PARTITION BY fichier, num_ligne)
),
kept AS (
    SELECT DISTINCT folder, layout, list({column_name: column_name, value: value} ORDER BY column_name) AS own
    FROM complete GROUP BY folder, layout, fichier, num_ligne
)
SELECT folder, layout, column_name, sql_type, count(value) AS row_count,
       count(DISTINCT value) AS distinct_count,
       coalesce(sum(if(sql_type = 'NVARCHAR(255)', length(value), try_cast(value AS DECIMAL(28, 2)))), 0)
           ::DOUBLE AS control_total
FROM types
LEFT JOIN (SELECT folder, layout, unnest(own, recursive := true) FROM kept)
    USING (folder, layout, column_name)
WHERE column_name <> 'date_chargement'
GROUP BY ALL

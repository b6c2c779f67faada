WITH files AS (
    SELECT fichier,
           max(CASE WHEN num_ligne = 1 AND content <> '' THEN len(fields) END)::INTEGER AS header_fields,
           list((num_ligne, ligne) ORDER BY num_ligne) AS lines
    FROM dropped_lines
    GROUP BY fichier
),
copies AS (
    SELECT fichier, header_fields, min(fichier) OVER (PARTITION BY lines) AS first_copy FROM files
),
shapes AS (
    SELECT copies.*,
           CASE WHEN num_ligne = 1 THEN 'header'
                WHEN content = '' THEN 'empty'
                WHEN fields IS NULL OR header_fields IS NULL THEN 'broken'
                WHEN len(fields) < header_fields THEN 'short'
                WHEN len(fields) > header_fields THEN 'long'
                ELSE 'ok' END AS shape
    FROM copies JOIN dropped_lines USING (fichier)
)
SELECT fichier, header_fields,
       count(*) FILTER (shape = 'empty') AS n_empty,
       count(*) FILTER (shape = 'broken') AS n_broken,
       count(*) FILTER (shape = 'short') AS n_short,
       count(*) FILTER (shape = 'long') AS n_long,
       count(*) FILTER (shape = 'ok') AS n_ok,
       first_copy
FROM shapes
GROUP BY fichier, header_fields, first_copy

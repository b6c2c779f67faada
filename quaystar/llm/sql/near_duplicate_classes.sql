WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i : i + 4] FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, size

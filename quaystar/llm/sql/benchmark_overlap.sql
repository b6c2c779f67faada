WITH split AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([words[i : i + 12] FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM split WHERE doc_id IS NULL AND len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS first,
           unnest([words[i : i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS place
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

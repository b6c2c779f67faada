-- Each line of the drop folder with its unquoted fields, which are null if its quotes are broken.
WITH contents AS (
    SELECT *,
           if(regexp_matches(fichier, '^depot/(livrasion|mouvements)/'), ';', ',') AS mark,
           regexp_replace(if(num_ligne = 1, regexp_replace(ligne, '^\x{FEFF}', ''), ligne), '\r$', '')
               AS content
    FROM lignes_csv
),
pieces AS (
    SELECT *,
           if(mark = ';',
              regexp_extract_all(content || ';', '("([^"]|"")*"|[^";]*);', 1),
              regexp_extract_all(content || ',', '("([^"]|"")*"|[^",]*),', 1)) AS pieces
    FROM contents
)
SELECT fichier, num_ligne, ligne, content,
       CASE WHEN list_sum([length(piece) + 1 FOR piece IN pieces]) = length(content) + 1
            THEN [if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece) FOR piece IN pieces]
       END AS fields
FROM pieces

WITH RECURSIVE names AS (
    SELECT DISTINCT id_produit, trim(regexp_replace(lower(nom_produit), ' +', ' ', 'g'), ' ') AS name
    FROM clean_produit
),
-- Each name, split at every place, with one character or none taken out there.
splits AS (
    SELECT id_produit, md5(left(name, place)) AS head, md5(substr(name, place + 1 + taken)) AS tail
    FROM (SELECT *, unnest(range(length(name) + 1 - taken)) AS place
          FROM (SELECT *, unnest([0, 1]) AS taken FROM names))
),
linked AS (
    SELECT DISTINCT one.id_produit AS a, other.id_produit AS b
    FROM splits AS one JOIN splits AS other USING (head, tail)
    WHERE one.id_produit <> other.id_produit
),
reached (id_produit, origin) AS (
    SELECT a, a FROM linked
    UNION
    SELECT b, origin FROM reached JOIN linked ON a = id_produit WHERE origin < b
)
SELECT id_produit, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id_produit

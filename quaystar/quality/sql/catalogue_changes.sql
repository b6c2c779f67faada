WITH relisted AS (SELECT DISTINCT * FROM dropped_produit WHERE COLUMNS(*) IS NOT NULL),
fates AS (
    SELECT *, 'removed' AS fate FROM (FROM clean_produit EXCEPT FROM relisted)
    UNION ALL SELECT *, 'added' FROM (FROM relisted EXCEPT FROM clean_produit)
    UNION ALL SELECT *, 'kept' FROM (FROM relisted INTERSECT FROM clean_produit)
)
SELECT id_produit,
       if(count(DISTINCT fate) = 1, min(fate), 'changed') AS change,
       count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'added') AS rows_added,
       count(*) FILTER (fate = 'kept') AS rows_kept,
       concat_ws(',',
           if(count(DISTINCT nom_produit) > 1, 'nom_produit', NULL),
           if(count(DISTINCT categorie) > 1, 'categorie', NULL),
           if(count(DISTINCT prix_unitaire) > 1, 'prix_unitaire', NULL),
           if(count(DISTINCT disponible) > 1, 'disponible', NULL),
           if(count(DISTINCT created_date) > 1, 'created_date', NULL)) AS differing_columns
FROM fates
GROUP BY id_produit
HAVING bool_or(fate <> 'kept')

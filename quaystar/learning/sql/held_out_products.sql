SELECT DISTINCT id_produit, nom_produit, categorie, created_date
FROM typed_produit
WHERE COLUMNS(['id_produit', 'nom_produit', 'created_date']) IS NOT NULL
  AND (categorie IS NULL OR created_date >= '2023-07-01')

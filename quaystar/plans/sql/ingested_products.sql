SELECT *, count(*) AS copies FROM dropped_produit WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL

SELECT DISTINCT *, DATE '2025-04-01' AS date_chargement
FROM lineitem
WHERE COLUMNS(*) IS NOT NULL
  AND NOT (isnan(l_quantity) OR isnan(l_extendedprice) OR isnan(l_discount) OR isnan(l_tax))

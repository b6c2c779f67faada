WITH sales AS (
    SELECT *, date_trunc('month', date_commande)::DATE AS month,
           (SELECT min(pays) FROM clean_entrepots WHERE id_entrepot = sale.id_entrepot) AS pays,
           (SELECT min(categorie) FROM clean_produit WHERE id_produit = sale.id_produit) AS categorie
    FROM clean_commandes AS sale
)
SELECT grouping(month, pays, categorie)::INTEGER AS level, month, pays, categorie,
       count(*) AS orders, sum(quantite)::BIGINT AS quantite, sum(prix_total)::DECIMAL(28, 2) AS ca,
       count(DISTINCT id_produit) AS products
FROM sales
GROUP BY CUBE (month, pays, categorie)
HAVING count(*) > 0

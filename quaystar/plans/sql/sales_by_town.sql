SELECT pays, ville, count(*) AS orders, sum(quantite)::BIGINT AS quantite,
       sum(prix_total)::DECIMAL(28, 2) AS ca
FROM clean_commandes JOIN clean_entrepots USING (id_entrepot)
WHERE year(date_commande) = 2024
GROUP BY pays, ville

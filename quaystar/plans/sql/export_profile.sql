WITH exported AS (
    SELECT 'fact_commandes' AS table_name, list_value(*COLUMNS(*)) AS texts
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders_fact)
    UNION ALL
    SELECT 'fact_livraison', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM deliveries_fact)
    UNION ALL
    SELECT 'fact_mouvement', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM movements_fact)
    UNION ALL
    SELECT 'dim_produit', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR, '2025-04-01' AS date_chargement FROM clean_produit)
    UNION ALL
    SELECT 'dim_entrepot', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*)::VARCHAR, '2025-04-01' AS date_chargement FROM clean_entrepots)
),
layouts (table_name, names) AS (
    VALUES
        ('fact_commandes', ['id_commande', 'id_produit', 'id_entrepot', 'Month_Name', 'Year_name',
            'nombre_total_commandes', 'CA', 'quantite_vendu_par_produit']),
        ('fact_livraison', ['id_entrepot', 'id_produit', 'id_client', 'nbre_commandes_livré',
            'nbre_commandes_en_retard', 'nbre_commandes_en_transit', 'quantite_livré',
            'Anomalies_livraisons', 'délai_livraison']),
        ('fact_mouvement', ['date_mouvement', 'id_produit', 'id_entrepot',
            'Total_réceptionné_par_produit', 'Total_expéditié_par_produit',
            'Stock_théorique_par_produit', 'Stock_théorique_par_entrepot']),
        ('dim_produit', ['id_produit', 'nom_produit', 'categorie', 'prix_unitaire', 'disponible',
            'created_date', 'date_chargement']),
        ('dim_entrepot', ['id_entrepot', 'nom_entrepot', 'ville', 'pays', 'capacite_max',
            'date_ouverture', 'date_chargement'])
),
headings AS (
    SELECT table_name, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INTEGER AS column_position
    FROM layouts
)
SELECT table_name, column_name, column_position,
       count(texts) AS row_count,
       count(texts) - count(texts[column_position]) AS null_count,
       count(DISTINCT texts[column_position]) AS distinct_count
FROM headings LEFT JOIN exported USING (table_name)
GROUP BY table_name, column_name, column_position

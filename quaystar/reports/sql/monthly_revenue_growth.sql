WITH months AS (
    SELECT id_entrepot, date_trunc('month', date_commande)::DATE AS month,
           sum(prix_total)::DECIMAL(28, 2) AS ca
    FROM clean_commandes
    GROUP BY ALL
)
SELECT this.*, last_month.ca AS ca_previous_month, last_year.ca AS ca_previous_year,
       (SELECT sum(ca) FROM months
        WHERE id_entrepot = this.id_entrepot AND year(month) = year(this.month) AND month <= this.month
       ) AS ca_year_to_date,
       CASE WHEN last_year.ca > 0 THEN this.ca::DOUBLE / last_year.ca::DOUBLE END AS year_ratio
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.id_entrepot = this.id_entrepot AND last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.id_entrepot = this.id_entrepot AND last_year.month = this.month - INTERVAL 1 YEAR

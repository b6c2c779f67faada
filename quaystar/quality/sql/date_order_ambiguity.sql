WITH errors AS (
    SELECT date_trunc('month', date_commande)::DATE AS month,
           abs((try_strptime(strftime(date_livraison, '%d/%m/%Y'), '%m/%d/%Y')::DATE
                - try_strptime(strftime(date_commande, '%d/%m/%Y'), '%m/%d/%Y')::DATE)
               - (date_livraison - date_commande)) AS error_days
    FROM clean_livrasion
)
SELECT month, count(*) AS deliveries, count(error_days) AS ambiguous,
       count(*) FILTER (error_days > 0) AS wrong_delays, max(error_days)::INTEGER AS worst_error_days
FROM errors
GROUP BY month

SELECT *, count(*) AS copies FROM dropped_commandes WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL

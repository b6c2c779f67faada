SELECT *, count(*) AS copies FROM dropped_livrasion WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL

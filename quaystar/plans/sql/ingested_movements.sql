SELECT *, count(*) AS copies FROM dropped_mouvements WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL

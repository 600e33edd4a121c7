-- uses: clean_panel
WITH t AS (SELECT * FROM clean_panel WHERE role = 'history' AND open = 1 AND sales > 0),
     sd AS (SELECT store_id, day_of_week, CAST(median(sales) AS DOUBLE) AS m FROM t GROUP BY ALL),
     s AS (SELECT store_id, CAST(median(sales) AS DOUBLE) AS m FROM t GROUP BY ALL),
     g AS (SELECT CAST(median(sales) AS DOUBLE) AS m FROM t)
SELECT f.id, CASE WHEN f.open = 0 THEN 0.0 ELSE coalesce(sd.m, s.m, (SELECT m FROM g)) END AS sales
FROM clean_panel f
LEFT JOIN sd ON sd.store_id = f.store_id AND sd.day_of_week = f.day_of_week
LEFT JOIN s ON s.store_id = f.store_id
WHERE f.role = 'future'
ORDER BY f.id

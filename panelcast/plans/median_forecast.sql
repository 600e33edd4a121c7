-- uses: fold_rows, training_rows
WITH sd AS (SELECT fold_no, store_id, day_of_week, CAST(median(sales) AS DOUBLE) AS m FROM training_rows GROUP BY ALL),
     s AS (SELECT fold_no, store_id, CAST(median(sales) AS DOUBLE) AS m FROM training_rows GROUP BY ALL),
     g AS (SELECT fold_no, CAST(median(sales) AS DOUBLE) AS m FROM training_rows GROUP BY ALL)
SELECT v.fold_no, v.store_id, v.date, v.day_of_week, v.sales,
       coalesce(sd.m, s.m, g.m) AS prediction,
       CASE WHEN sd.m IS NOT NULL THEN 'store_dow' WHEN s.m IS NOT NULL THEN 'store'
            WHEN g.m IS NOT NULL THEN 'global' END AS level
FROM fold_rows v
LEFT JOIN sd ON sd.fold_no = v.fold_no AND sd.store_id = v.store_id AND sd.day_of_week = v.day_of_week
LEFT JOIN s ON s.fold_no = v.fold_no AND s.store_id = v.store_id
LEFT JOIN g ON g.fold_no = v.fold_no
WHERE v.role = 'val' AND v.trainable = 1

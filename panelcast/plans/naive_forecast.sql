-- uses: fold_rows, training_rows
WITH m AS (SELECT fold_no, store_id, avg(sales) AS m FROM training_rows GROUP BY ALL)
SELECT v.fold_no, v.store_id, v.date, v.sales,
       coalesce(CAST(l.sales AS DOUBLE), m.m, 0.0) AS prediction,
       CASE WHEN l.sales IS NOT NULL THEN 'lag7' WHEN m.m IS NOT NULL THEN 'store_mean' ELSE 'zero' END AS level
FROM fold_rows v
LEFT JOIN training_rows l ON l.fold_no = v.fold_no AND l.store_id = v.store_id AND l.date = v.date - 7
LEFT JOIN m ON m.fold_no = v.fold_no AND m.store_id = v.store_id
WHERE v.role = 'val' AND v.trainable = 1

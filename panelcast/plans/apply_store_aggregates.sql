-- uses: fold_rows, training_rows, store_sales_stats, store_dow_mean, store_dow_customers, promo_sales_ratio
WITH g AS (SELECT fold_no, avg(sales) AS global_mean FROM training_rows GROUP BY fold_no),
     c AS (SELECT fold_no, avg(store_dow_avg_customers) AS cust_fallback FROM store_dow_customers GROUP BY fold_no)
SELECT r.fold_no, r.role, r.store_id, r.date,
       coalesce(s.store_sales_mean, g.global_mean) AS store_sales_mean,
       coalesce(s.store_sales_median, g.global_mean) AS store_sales_median,
       coalesce(d.store_dow_mean, g.global_mean) AS store_dow_mean,
       coalesce(dc.store_dow_avg_customers, c.cust_fallback) AS store_dow_avg_customers,
       coalesce(p.promo_sales_ratio, 1.0) AS store_promo_sales_ratio
FROM fold_rows r
LEFT JOIN g ON g.fold_no = r.fold_no
LEFT JOIN c ON c.fold_no = r.fold_no
LEFT JOIN store_sales_stats s ON s.fold_no = r.fold_no AND s.store_id = r.store_id
LEFT JOIN store_dow_mean d ON d.fold_no = r.fold_no AND d.store_id = r.store_id AND d.day_of_week = r.day_of_week
LEFT JOIN store_dow_customers dc ON dc.fold_no = r.fold_no AND dc.store_id = r.store_id AND dc.day_of_week = r.day_of_week
LEFT JOIN promo_sales_ratio p ON p.fold_no = r.fold_no AND p.store_id = r.store_id
WHERE r.trainable = 1

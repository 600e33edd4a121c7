-- uses: training_rows
SELECT t.fold_no, t.store_id, avg(t.sales) AS store_sales_mean,
       CAST(median(t.sales) AS DOUBLE) AS store_sales_median, g.global_mean
FROM training_rows t
JOIN (SELECT fold_no, avg(sales) AS global_mean FROM training_rows GROUP BY fold_no) g USING (fold_no)
GROUP BY t.fold_no, t.store_id, g.global_mean

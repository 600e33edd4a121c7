-- uses: training_rows
SELECT fold_no, store_id, day_of_week, avg(customers) AS store_dow_avg_customers
FROM training_rows GROUP BY fold_no, store_id, day_of_week

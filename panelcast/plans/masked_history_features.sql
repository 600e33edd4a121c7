-- uses: fold_rows, clean_history
WITH v AS (SELECT r.fold_no, r.store_id, r.date, p.train_end FROM fold_rows r JOIN fold_plan p USING (fold_no) WHERE r.role = 'val'),
     m AS (
  SELECT v.fold_no, v.store_id, v.date,
         avg(h.sales) FILTER (WHERE h.date >= v.date - 7) AS sales_roll_mean_7, avg(h.sales) AS sales_roll_mean_28
  FROM v LEFT JOIN clean_history h
    ON h.store_id = v.store_id AND h.date BETWEEN v.date - 28 AND v.date - 1 AND h.date <= v.train_end
  GROUP BY v.fold_no, v.store_id, v.date)
SELECT v.fold_no, v.store_id, v.date,
       CAST(l7.sales AS DOUBLE) AS sales_lag_7, CAST(l14.sales AS DOUBLE) AS sales_lag_14,
       CAST(l28.sales AS DOUBLE) AS sales_lag_28, m.sales_roll_mean_7, m.sales_roll_mean_28
FROM v
LEFT JOIN clean_history l7 ON l7.store_id = v.store_id AND l7.date = v.date - 7 AND l7.date <= v.train_end
LEFT JOIN clean_history l14 ON l14.store_id = v.store_id AND l14.date = v.date - 14 AND l14.date <= v.train_end
LEFT JOIN clean_history l28 ON l28.store_id = v.store_id AND l28.date = v.date - 28 AND l28.date <= v.train_end
JOIN m ON m.fold_no = v.fold_no AND m.store_id = v.store_id AND m.date = v.date

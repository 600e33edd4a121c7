-- uses: clean_history
SELECT h.store_id, h.date, CAST(l7.sales AS DOUBLE) AS sales_lag_7, CAST(l14.sales AS DOUBLE) AS sales_lag_14,
       CAST(l28.sales AS DOUBLE) AS sales_lag_28, CAST(l365.sales AS DOUBLE) AS sales_lag_365
FROM clean_history h
LEFT JOIN clean_history l7 ON l7.store_id = h.store_id AND l7.date = h.date - 7
LEFT JOIN clean_history l14 ON l14.store_id = h.store_id AND l14.date = h.date - 14
LEFT JOIN clean_history l28 ON l28.store_id = h.store_id AND l28.date = h.date - 28
LEFT JOIN clean_history l365 ON l365.store_id = h.store_id AND l365.date = h.date - 365

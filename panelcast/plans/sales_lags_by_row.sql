-- uses: clean_history
SELECT store_id, date,
       CAST(lag(sales, 7) OVER w AS DOUBLE) AS sales_row_lag_7, CAST(lag(sales, 14) OVER w AS DOUBLE) AS sales_row_lag_14,
       CAST(lag(sales, 28) OVER w AS DOUBLE) AS sales_row_lag_28, CAST(lag(sales, 365) OVER w AS DOUBLE) AS sales_row_lag_365
FROM clean_history WINDOW w AS (PARTITION BY store_id ORDER BY date)

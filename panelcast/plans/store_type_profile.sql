-- uses: loaded_history
SELECT store_type, CAST(round_even(avg(sales), 0) AS DOUBLE) AS mean_sales,
       CAST(round_even(CAST(median(sales) AS DOUBLE), 0) AS DOUBLE) AS median_sales, count(*) AS n
FROM loaded_history WHERE open = 1 AND store_type IS NOT NULL GROUP BY store_type

-- uses: loaded_history
SELECT day_of_week, avg(sales) AS mean_sales, count(*) AS n FROM loaded_history WHERE open = 1 GROUP BY day_of_week

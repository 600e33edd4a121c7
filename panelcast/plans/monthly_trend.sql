-- uses: loaded_history
WITH o AS (SELECT last_day(date) AS month_end, sales FROM loaded_history WHERE open = 1),
     months AS (SELECT last_day(CAST(m AS DATE)) AS month_end FROM (
       SELECT unnest(generate_series(CAST(date_trunc('month', min(month_end)) AS DATE),
                                     CAST(date_trunc('month', max(month_end)) AS DATE), INTERVAL 1 MONTH)) AS m FROM o))
SELECT months.month_end, avg(o.sales) AS mean_sales
FROM months LEFT JOIN o ON o.month_end = months.month_end GROUP BY months.month_end

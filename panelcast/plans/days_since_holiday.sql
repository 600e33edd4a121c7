-- uses: holiday_days
SELECT store_id, date, CAST(least(coalesce(day - max(hday) OVER (
         PARTITION BY store_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 999), 999) AS INTEGER)
       AS days_since_holiday
FROM holiday_days

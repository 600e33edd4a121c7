-- uses: holiday_days
SELECT store_id, date, CAST(least(coalesce(min(hday) OVER (
         PARTITION BY store_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - day, 999), 999) AS INTEGER)
       AS days_to_holiday
FROM holiday_days

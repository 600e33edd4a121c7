-- uses: clean_history
SELECT store_id, date, CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year,
       CAST(day(date) AS INTEGER) AS day_of_month
FROM clean_history

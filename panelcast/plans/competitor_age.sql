-- uses: clean_history
SELECT store_id, date,
       CAST(greatest(12 * (year(date) - competition_open_year) + (month(date) - competition_open_month), 0) AS INTEGER)
       AS competition_open_months
FROM clean_history

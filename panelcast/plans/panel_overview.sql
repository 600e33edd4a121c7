-- uses: loaded_history
SELECT count(*) AS n_rows, count(DISTINCT store_id) AS n_stores, min(date) AS first_date, max(date) AS last_date
FROM loaded_history

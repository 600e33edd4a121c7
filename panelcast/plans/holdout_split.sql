-- uses: clean_history
SELECT store_id, date,
       CASE WHEN date <= (SELECT max(date) FROM clean_history) - 42 THEN 'train' ELSE 'val' END AS role,
       CAST(0 AS INTEGER) AS fold_no
FROM clean_history

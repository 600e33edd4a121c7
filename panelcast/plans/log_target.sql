-- uses: clean_panel
SELECT role, id, store_id, date, ln(1 + CAST(CASE WHEN sales < 0 THEN 0 ELSE sales END AS DOUBLE)) AS sales_log
FROM clean_panel

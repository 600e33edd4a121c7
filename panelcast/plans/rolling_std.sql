-- uses: clean_history
SELECT h.store_id, h.date, stddev_samp(p.sales) AS sales_roll_std_7
FROM clean_history h
LEFT JOIN clean_history p ON p.store_id = h.store_id AND p.date BETWEEN h.date - 7 AND h.date - 1
GROUP BY h.store_id, h.date

-- uses: clean_history
SELECT h.store_id, h.date,
       avg(p.sales) FILTER (WHERE p.date >= h.date - 7) AS sales_roll_mean_7,
       avg(p.sales) AS sales_roll_mean_28
FROM clean_history h
LEFT JOIN clean_history p ON p.store_id = h.store_id AND p.date BETWEEN h.date - 28 AND h.date - 1
GROUP BY h.store_id, h.date

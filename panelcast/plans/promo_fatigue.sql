-- uses: clean_history
SELECT h.store_id, h.date, CAST(coalesce(sum(p.promo), 0) AS INTEGER) AS promo_days_28
FROM clean_history h
LEFT JOIN clean_history p ON p.store_id = h.store_id AND p.date BETWEEN h.date - 28 AND h.date - 1
GROUP BY h.store_id, h.date

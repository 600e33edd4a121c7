-- uses: clean_panel
WITH f AS (SELECT * FROM clean_panel WHERE role = 'future'),
     h AS (SELECT * FROM clean_panel WHERE role = 'history'),
     m AS (
  SELECT f.id, avg(h.sales) FILTER (WHERE h.date >= f.date - 7) AS sales_roll_mean_7, avg(h.sales) AS sales_roll_mean_28
  FROM f LEFT JOIN h ON h.store_id = f.store_id AND h.date BETWEEN f.date - 28 AND f.date - 1
  GROUP BY f.id)
SELECT f.id, f.store_id, f.date, CAST(l7.sales AS DOUBLE) AS sales_lag_7, CAST(l28.sales AS DOUBLE) AS sales_lag_28,
       CAST(l365.sales AS DOUBLE) AS sales_lag_365, m.sales_roll_mean_7, m.sales_roll_mean_28
FROM f
LEFT JOIN h l7 ON l7.store_id = f.store_id AND l7.date = f.date - 7
LEFT JOIN h l28 ON l28.store_id = f.store_id AND l28.date = f.date - 28
LEFT JOIN h l365 ON l365.store_id = f.store_id AND l365.date = f.date - 365
JOIN m ON m.id = f.id

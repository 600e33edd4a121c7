-- uses: median_forecast, clean_history
WITH f AS (
  SELECT m.*, h.store_type FROM median_forecast m
  JOIN clean_history h ON h.store_id = m.store_id AND h.date = m.date
  WHERE m.fold_no = (SELECT max(fold_no) FROM median_forecast)
), seg AS (
  SELECT 'all' AS dimension, 'all' AS segment, * FROM f
  UNION ALL SELECT 'store_type', store_type, * FROM f
  UNION ALL SELECT 'day_of_week', CAST(day_of_week AS VARCHAR), * FROM f
)
SELECT max(fold_no) AS fold_no, dimension, segment, count(*) AS n,
       coalesce(sqrt(avg(((sales - prediction) / sales) ^ 2) FILTER (WHERE sales <> 0 AND prediction IS NOT NULL)), 0.0) AS rmspe,
       CASE WHEN dimension = 'all' THEN avg(abs(sales - prediction)) FILTER (WHERE prediction IS NOT NULL) END AS mae,
       CASE WHEN dimension = 'all' THEN coalesce(avg(abs((sales - prediction) / sales)) FILTER (WHERE sales <> 0 AND prediction IS NOT NULL), 0.0) END AS mape
FROM seg GROUP BY dimension, segment

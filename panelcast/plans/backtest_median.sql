-- uses: fold_rows, median_forecast
SELECT c.fold_no, c.n_train, c.n_val, coalesce(s.n_scored, 0) AS n_scored,
       coalesce(s.rmspe, 0.0) AS rmspe, s.mae, coalesce(s.mape, 0.0) AS mape
FROM (SELECT fold_no, count(*) FILTER (WHERE role = 'train' AND trainable = 1) AS n_train,
             count(*) FILTER (WHERE role = 'val' AND trainable = 1) AS n_val
      FROM fold_rows GROUP BY fold_no) c
LEFT JOIN (
  SELECT fold_no, count(prediction) AS n_scored,
         sqrt(avg(((sales - prediction) / sales) ^ 2) FILTER (WHERE sales <> 0 AND prediction IS NOT NULL)) AS rmspe,
         avg(abs(sales - prediction)) FILTER (WHERE prediction IS NOT NULL) AS mae,
         avg(abs((sales - prediction) / sales)) FILTER (WHERE sales <> 0 AND prediction IS NOT NULL) AS mape
  FROM median_forecast GROUP BY fold_no) s USING (fold_no)

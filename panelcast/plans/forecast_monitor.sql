-- uses: median_forecast
-- Weekly error and bias of each store's median forecasts on the last usable fold.
SELECT store_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n,
       sqrt(avg(((sales - prediction) / sales) ** 2)) AS rmspe, sum(prediction) / sum(sales) - 1 AS bias
FROM median_forecast
WHERE fold_no = (SELECT max(fold_no) FROM fold_rows)
GROUP BY ALL

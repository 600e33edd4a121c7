-- uses: backtest_median, backtest_naive
SELECT model, CAST(count(*) AS INTEGER) AS n_folds, avg(rmspe) AS rmspe_mean,
       coalesce(stddev_pop(rmspe), 0.0) AS rmspe_std, avg(mae) AS mae_mean, avg(mape) AS mape_mean
FROM (SELECT 'median' AS model, * FROM backtest_median UNION ALL SELECT 'naive' AS model, * FROM backtest_naive) t
GROUP BY model

-- uses: loaded_history
SELECT base_mean, promo_mean,
       CASE WHEN base_mean IS NULL OR promo_mean IS NULL OR base_mean = 0 THEN NULL ELSE (promo_mean / base_mean - 1) * 100 END AS uplift_pct
FROM (SELECT avg(sales) FILTER (WHERE promo = 0) AS base_mean, avg(sales) FILTER (WHERE promo = 1) AS promo_mean
      FROM loaded_history WHERE open = 1) t

-- uses: training_rows
SELECT fold_no, store_id, promo_mean, base_mean,
       CASE WHEN base_mean IS NULL OR base_mean = 0 OR promo_mean IS NULL THEN NULL
            ELSE promo_mean / base_mean END AS promo_sales_ratio
FROM (
  SELECT fold_no, store_id, avg(sales) FILTER (WHERE promo = 1) AS promo_mean,
         avg(sales) FILTER (WHERE promo = 0) AS base_mean
  FROM training_rows GROUP BY fold_no, store_id) t

-- uses: training_rows
WITH s AS (SELECT fold_no, store_id, arg_min(store_type, date) AS cluster, avg(sales) AS store_mean
           FROM training_rows GROUP BY fold_no, store_id),
     c AS (SELECT fold_no, store_type AS cluster, avg(sales) AS cluster_mean FROM training_rows GROUP BY fold_no, store_type)
SELECT s.fold_no, s.store_id, s.cluster, s.store_mean, c.cluster_mean,
       CASE WHEN c.cluster_mean = 0 THEN 1.0 ELSE s.store_mean / c.cluster_mean END AS scale
FROM s LEFT JOIN c ON c.fold_no = s.fold_no AND c.cluster = s.cluster

-- uses: fold_rows, topdown_scales, cluster_series
SELECT v.fold_no, v.store_id, v.date, v.sales,
       coalesce(greatest(c.mean_sales * s.scale, 0.0), 0.0) AS prediction
FROM fold_rows v
LEFT JOIN topdown_scales s ON s.fold_no = v.fold_no AND s.store_id = v.store_id
LEFT JOIN cluster_series c ON c.fold_no = v.fold_no AND c.store_type = s.cluster AND c.date = v.date - 364
WHERE v.role = 'val' AND v.trainable = 1

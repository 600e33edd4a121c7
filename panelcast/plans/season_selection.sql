-- uses: cluster_series
SELECT fold_no, min(n) AS min_observed_days,
       CAST(CASE WHEN min(n) >= 730 THEN [7, 365] ELSE [7] END AS INTEGER[]) AS seasons
FROM (SELECT fold_no, store_type, count(*) FILTER (WHERE observed) AS n FROM cluster_series GROUP BY fold_no, store_type) t
GROUP BY fold_no

-- uses: training_rows
WITH obs AS (SELECT fold_no, store_type, date, avg(sales) AS mean_sales FROM training_rows GROUP BY fold_no, store_type, date),
     ends AS (SELECT fold_no, max(date) AS end_date FROM training_rows GROUP BY fold_no),
     spans AS (SELECT o.fold_no, o.store_type, min(o.date) AS start_date, max(e.end_date) AS end_date
               FROM obs o JOIN ends e ON e.fold_no = o.fold_no GROUP BY o.fold_no, o.store_type),
     grid AS (SELECT fold_no, store_type, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date FROM spans),
     g AS (SELECT grid.fold_no, grid.store_type, grid.date, obs.mean_sales AS m,
                  max(CASE WHEN obs.mean_sales IS NOT NULL THEN grid.date END) OVER (
                    PARTITION BY grid.fold_no, grid.store_type ORDER BY grid.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
                  min(CASE WHEN obs.mean_sales IS NOT NULL THEN grid.date END) OVER (
                    PARTITION BY grid.fold_no, grid.store_type ORDER BY grid.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd
           FROM grid LEFT JOIN obs ON obs.fold_no = grid.fold_no AND obs.store_type = grid.store_type AND obs.date = grid.date)
SELECT g.fold_no, g.store_type, g.date,
       CASE WHEN g.m IS NOT NULL THEN g.m
            WHEN g.nd IS NULL THEN p.mean_sales
            ELSE p.mean_sales + (n.mean_sales - p.mean_sales) * CAST(g.date - g.pd AS BIGINT) / CAST(g.nd - g.pd AS BIGINT) END AS mean_sales,
       g.m IS NOT NULL AS observed
FROM g
LEFT JOIN obs p ON p.fold_no = g.fold_no AND p.store_type = g.store_type AND p.date = g.pd
LEFT JOIN obs n ON n.fold_no = g.fold_no AND n.store_type = g.store_type AND n.date = g.nd

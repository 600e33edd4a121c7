-- uses: loaded_history
WITH vals AS (
  SELECT 'raw' AS scale, CAST(sales AS DOUBLE) AS v FROM loaded_history WHERE open = 1 AND sales IS NOT NULL
  UNION ALL
  SELECT 'log1p', ln(1 + CAST(sales AS DOUBLE)) FROM loaded_history WHERE open = 1 AND sales IS NOT NULL AND sales >= 0
), st AS (SELECT scale, min(v) AS lo, max(v) AS hi FROM vals GROUP BY scale),
bins AS (SELECT st.*, b.bin FROM st, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 61)) b),
grid AS (
  SELECT scale, bin, lo, hi, (hi - lo) / 60 AS w,
         CASE WHEN lo = hi THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 60) END AS lower,
         CASE WHEN lo = hi THEN lo ELSE lo + bin * ((hi - lo) / 60) END AS upper
  FROM bins)
SELECT g.scale, g.bin, g.lower, g.upper,
       count(v.v) AS count
FROM grid g LEFT JOIN vals v ON v.scale = g.scale AND (
  (g.lo = g.hi AND g.bin = 1)
  OR (g.lo <> g.hi AND v.v >= g.lower AND (v.v < g.upper OR (g.bin = 60))))
GROUP BY g.scale, g.bin, g.lower, g.upper

-- uses: current_store_days
-- Current history rows and future rows with normalised codes and raw store attributes.
SELECT f.role, f.id, f.store_id, f.date, f.day_of_week, f.sales, f.customers, f.open, f.promo,
       f.state_holiday, f.school_holiday, s.store_type, s.assortment, s.competition_distance,
       s.competition_open_month, s.competition_open_year, s.promo2, s.promo2_since_week,
       s.promo2_since_year, s.promo_interval
FROM (
  SELECT 'history' AS role, CAST(NULL AS BIGINT) AS id, store_id, date, day_of_week, sales, customers,
         open, promo, CASE WHEN state_holiday IS NULL THEN '0' WHEN regexp_replace(state_holiday, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '0.0', 'nan') THEN '0' ELSE regexp_replace(state_holiday, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS state_holiday, school_holiday
  FROM current_store_days
  UNION ALL
  SELECT 'future' AS role, id, store_id, date, day_of_week, CAST(NULL AS BIGINT) AS sales,
         CAST(NULL AS INTEGER) AS customers, coalesce(open, 1) AS open, promo,
         CASE WHEN state_holiday IS NULL THEN '0' WHEN regexp_replace(state_holiday, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '0.0', 'nan') THEN '0' ELSE regexp_replace(state_holiday, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS state_holiday, school_holiday
  FROM future_days
) f
LEFT JOIN store_info s ON s.store_id = f.store_id

WITH k AS (SELECT count(*) AS c FROM store_days GROUP BY store_id, date)
SELECT 'dup_key' AS "check", CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS failing_rows FROM k
UNION ALL SELECT 'dup_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (SELECT count(*) AS c FROM store_days GROUP BY store_id, date, day_of_week, sales, customers, open, promo, state_holiday, school_holiday, recorded_at) r2
UNION ALL SELECT 'dow_mismatch', count(*) FILTER (WHERE day_of_week <> isodow(date)) FROM store_days
UNION ALL SELECT 'open_null', count(*) FILTER (WHERE open IS NULL) FROM store_days
UNION ALL SELECT 'open_invalid', count(*) FILTER (WHERE open IS NOT NULL AND open NOT IN (0, 1)) FROM store_days
UNION ALL SELECT 'sales_null', count(*) FILTER (WHERE sales IS NULL) FROM store_days
UNION ALL SELECT 'sales_negative', count(*) FILTER (WHERE sales < 0) FROM store_days
UNION ALL SELECT 'closed_with_sales', count(*) FILTER (WHERE open = 0 AND sales IS NOT NULL AND sales <> 0) FROM store_days
UNION ALL SELECT 'holiday_unknown', count(*) FILTER (WHERE (CASE WHEN state_holiday IS NULL THEN '0' WHEN regexp_replace(state_holiday, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('0', '0.0', 'nan') THEN '0' ELSE regexp_replace(state_holiday, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END) NOT IN ('0', 'a', 'b', 'c')) FROM store_days
UNION ALL SELECT 'unknown_store', count(*) FROM store_days d WHERE NOT EXISTS (SELECT 1 FROM store_info s WHERE s.store_id = d.store_id)

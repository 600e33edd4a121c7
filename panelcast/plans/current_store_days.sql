-- Current version of each (store_id, date): latest recorded_at, ties by the larger values.
SELECT store_id, date, day_of_week, sales, customers, open, promo, state_holiday, school_holiday, recorded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store_id, date
    ORDER BY recorded_at DESC, sales DESC NULLS LAST, customers DESC NULLS LAST, open DESC NULLS LAST,
             promo DESC NULLS LAST, state_holiday DESC NULLS LAST, school_holiday DESC NULLS LAST,
             day_of_week DESC NULLS LAST) AS rn
  FROM store_days) t
WHERE rn = 1

-- uses: load_panel
-- Store attributes imputed and recurring-promotion months decoded.
SELECT role, id, store_id, date, day_of_week, sales, customers, open, promo, state_holiday, school_holiday,
       coalesce(store_type, 'missing') AS store_type,
       coalesce(assortment, 'missing') AS assortment,
       coalesce(competition_distance, 100000.0) AS competition_distance,
       coalesce(CAST(trunc(competition_open_month) AS INTEGER), 1) AS competition_open_month,
       coalesce(CAST(trunc(competition_open_year) AS INTEGER), 1900) AS competition_open_year,
       promo2,
       coalesce(CAST(trunc(promo2_since_week) AS INTEGER), 1) AS promo2_since_week,
       coalesce(CAST(trunc(promo2_since_year) AS INTEGER), 2100) AS promo2_since_year,
       promo_interval,
       CAST(coalesce(list_sort(list_distinct(list_filter(list_transform(string_split(promo_interval, ','),
         lambda t: CASE t WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
                   WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8
                   WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END),
         lambda x: x IS NOT NULL))), []) AS INTEGER[]) AS promo2_months
FROM load_panel

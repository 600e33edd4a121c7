-- uses: loaded_history
SELECT 'competition_distance' AS attribute, avg(CASE WHEN competition_distance IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM loaded_history
UNION ALL SELECT 'competition_open_year', avg(CASE WHEN competition_open_year IS NULL THEN 1.0 ELSE 0.0 END) FROM loaded_history
UNION ALL SELECT 'promo2_since_year', avg(CASE WHEN promo2_since_year IS NULL THEN 1.0 ELSE 0.0 END) FROM loaded_history
UNION ALL SELECT 'promo_interval', avg(CASE WHEN promo_interval IS NULL THEN 1.0 ELSE 0.0 END) FROM loaded_history

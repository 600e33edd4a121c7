-- uses: load_panel, clean_panel
SELECT a.attribute, a.filled, b.remaining FROM (
  SELECT 'competition_distance' AS attribute, count(*) FILTER (WHERE competition_distance IS NULL) AS filled FROM load_panel
  UNION ALL SELECT 'competition_open_month', count(*) FILTER (WHERE competition_open_month IS NULL) FROM load_panel
  UNION ALL SELECT 'competition_open_year', count(*) FILTER (WHERE competition_open_year IS NULL) FROM load_panel
  UNION ALL SELECT 'promo2_since_week', count(*) FILTER (WHERE promo2_since_week IS NULL) FROM load_panel
  UNION ALL SELECT 'promo2_since_year', count(*) FILTER (WHERE promo2_since_year IS NULL) FROM load_panel
  UNION ALL SELECT 'store_type', count(*) FILTER (WHERE store_type IS NULL) FROM load_panel
  UNION ALL SELECT 'assortment', count(*) FILTER (WHERE assortment IS NULL) FROM load_panel) a
JOIN (
  SELECT 'competition_distance' AS attribute, count(*) FILTER (WHERE competition_distance IS NULL) AS remaining FROM clean_panel
  UNION ALL SELECT 'competition_open_month', count(*) FILTER (WHERE competition_open_month IS NULL) FROM clean_panel
  UNION ALL SELECT 'competition_open_year', count(*) FILTER (WHERE competition_open_year IS NULL) FROM clean_panel
  UNION ALL SELECT 'promo2_since_week', count(*) FILTER (WHERE promo2_since_week IS NULL) FROM clean_panel
  UNION ALL SELECT 'promo2_since_year', count(*) FILTER (WHERE promo2_since_year IS NULL) FROM clean_panel
  UNION ALL SELECT 'store_type', count(*) FILTER (WHERE store_type IS NULL) FROM clean_panel
  UNION ALL SELECT 'assortment', count(*) FILTER (WHERE assortment IS NULL) FROM clean_panel) b USING (attribute)

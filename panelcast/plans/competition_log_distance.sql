-- uses: clean_history
SELECT store_id, date, ln(1 + competition_distance) AS competition_distance_log FROM clean_history

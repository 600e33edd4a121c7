-- uses: clean_history
SELECT store_id, date,
       CASE state_holiday WHEN 'a' THEN 1 WHEN 'b' THEN 2 WHEN 'c' THEN 3 ELSE 0 END AS state_holiday_enc
FROM clean_history

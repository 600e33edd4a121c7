-- uses: clean_history
SELECT store_id, date, CAST(date - DATE '1970-01-01' AS BIGINT) AS day,
       CASE WHEN state_holiday <> '0' THEN CAST(date - DATE '1970-01-01' AS BIGINT) END AS hday
FROM clean_history

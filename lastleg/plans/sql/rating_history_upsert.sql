-- uses: rating_csv_load
SELECT * EXCLUDE (file_id, line_no, accepted)
FROM (FROM rating_csv_load WHERE accepted UNION ALL BY NAME FROM rating_history)
QUALIFY row_number() OVER (PARTITION BY rider_id, date ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1

-- uses: rating_csv_load
SELECT * EXCLUDE (accepted) FROM rating_csv_load WHERE accepted

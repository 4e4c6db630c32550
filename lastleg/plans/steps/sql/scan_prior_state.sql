SELECT * FROM rating_history WHERE date = DATE '2024-01-29'

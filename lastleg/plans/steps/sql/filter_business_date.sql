-- uses: filter_trailing_window
SELECT * FROM filter_trailing_window WHERE date = DATE '2024-01-30'

-- uses: active_riders
SELECT * FROM active_riders

-- uses: stored_daily_rating
SELECT * FROM stored_daily_rating

-- uses: daily_rating
SELECT * FROM daily_rating

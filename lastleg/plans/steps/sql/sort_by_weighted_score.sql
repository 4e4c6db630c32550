-- uses: daily_rating
SELECT * FROM daily_rating ORDER BY weighted_score NULLS LAST, rider_id

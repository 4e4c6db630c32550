-- The whole history once the business date's ratings are upserted.
-- uses: stored_daily_rating
SELECT * FROM stored_daily_rating
UNION ALL
SELECT * FROM rating_history ANTI JOIN stored_daily_rating USING (rider_id, date)

-- uses: two_rated_days
SELECT * FROM two_rated_days ORDER BY rider_id, date

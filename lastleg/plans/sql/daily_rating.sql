-- uses: two_rated_days
SELECT * FROM two_rated_days QUALIFY date = max(date) OVER (PARTITION BY rider_id)

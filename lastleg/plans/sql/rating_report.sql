-- uses: daily_rating, two_rated_days
SELECT 'ratings' AS dataset, row_number() OVER (ORDER BY weighted_score NULLS LAST, rider_id) AS position, *
FROM daily_rating
UNION ALL
SELECT 'raw_data', row_number() OVER (ORDER BY rider_id, date), *
FROM two_rated_days

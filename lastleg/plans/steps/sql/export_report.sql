-- uses: rating_report
SELECT 'ratings' AS dataset, row_number() OVER (ORDER BY weighted_score DESC NULLS LAST, rider_id) AS position, *
FROM daily_rating
UNION ALL
SELECT * FROM rating_report WHERE dataset = 'raw_data'

-- uses: rider_day_scores
SELECT * EXCLUDE (attendance_bonus), 0 AS count, score AS weighted_score, 0::DOUBLE AS rating FROM rider_day_scores

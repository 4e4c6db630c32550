-- The business date's smoothed scores beside the stored rows of the day before.
-- uses: rider_day_scores
SELECT *, 5 * ((CASE WHEN weighted_score > 180 THEN 180 ELSE weighted_score END + 35) / 215) AS rating
FROM (
  SELECT s.* EXCLUDE (attendance_bonus),
         CASE WHEN w IS NULL OR c IS NULL THEN 0 WHEN attendance_status IN (1, 3, 5) THEN c ELSE c + 1 END AS count,
         CASE WHEN w IS NULL OR c IS NULL THEN score
              WHEN attendance_status IN (1, 3, 5) THEN w
              WHEN c >= 3 THEN w * 0.7::DOUBLE + score * 0.3::DOUBLE
              ELSE (score + w * c) / (1 + c) END AS weighted_score
  FROM rider_day_scores s
  LEFT JOIN (SELECT rider_id, weighted_score::DOUBLE AS w, count AS c
             FROM rating_history WHERE date = DATE '2024-01-29') USING (rider_id)
  WHERE date = DATE '2024-01-30'
  UNION ALL BY NAME
  SELECT * EXCLUDE (rating) FROM rating_history WHERE date = DATE '2024-01-29')

-- The scored days from the business date on, each with any state stored for its day before.
-- uses: rider_day_scores
SELECT 'current' AS scenario, s.* EXCLUDE (attendance_bonus),
       h.weighted_score::DOUBLE AS stored_w, h.count AS stored_c, DATE '2024-02-11' AS last_run
FROM rider_day_scores s
LEFT JOIN rating_history h ON h.rider_id = s.rider_id AND h.date = s.date - 1
WHERE s.date BETWEEN DATE '2024-01-30' AND last_run

-- The stored rider-days whose day before holds a complete state. A missing score counts as 0.
-- uses: lag_prior_state
SELECT rider_id, date, attendance_status, coalesce(score, 0)::DOUBLE AS score, previous_weighted_score, previous_count
FROM lag_prior_state
JOIN rating_history USING (rider_id, date)
WHERE previous_weighted_score IS NOT NULL AND previous_count IS NOT NULL

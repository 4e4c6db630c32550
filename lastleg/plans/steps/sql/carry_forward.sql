-- uses: days_after_a_state
SELECT *, previous_weighted_score AS weighted_score, previous_count AS count
FROM days_after_a_state
WHERE attendance_status IN (1, 3, 5)

-- uses: days_after_a_state
SELECT *, (score + previous_weighted_score * previous_count) / (1 + previous_count) AS weighted_score,
       previous_count + 1 AS count
FROM days_after_a_state
WHERE coalesce(attendance_status, 0) NOT IN (1, 3, 5) AND previous_count < 3

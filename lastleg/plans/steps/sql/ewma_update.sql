-- uses: days_after_a_state
SELECT *, previous_weighted_score * 0.7::DOUBLE + score * 0.3::DOUBLE AS weighted_score, previous_count + 1 AS count
FROM days_after_a_state
WHERE coalesce(attendance_status, 0) NOT IN (1, 3, 5) AND previous_count >= 3

-- uses: attended_days
SELECT * EXCLUDE (attendance_weight) FROM attended_days

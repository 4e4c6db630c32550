-- uses: attendance_metrics
SELECT rider_id, date, hours AS recorded_hours, total_hours
FROM attendance_metrics
JOIN standing_attendance USING (rider_id, date)

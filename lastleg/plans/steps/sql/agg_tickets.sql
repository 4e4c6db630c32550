-- uses: attendance_metrics
SELECT rider_id, date, tickets_count, tickets FROM attendance_metrics

-- uses: rider_day_scores
SELECT rider_id, date, attendance_status, n_order_count, attendance_bonus FROM rider_day_scores

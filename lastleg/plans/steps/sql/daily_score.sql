-- uses: rider_day_scores
SELECT rider_id, date, order_per_hour, percent_delivery_sla, attendance_bonus, tickets_count, score
FROM rider_day_scores

-- uses: rider_day_scores
SELECT rider_id, date, total_hours, n_order_count, delivery_sla, order_per_hour, percent_delivery_sla
FROM rider_day_scores

-- uses: rider_day_scores
SELECT rider_id, date,
       round_even(COLUMNS('total_hours|order_per_hour|n_order_count|delivery_sla|score') * 10, 0) / 10 + 0.0
FROM rider_day_scores

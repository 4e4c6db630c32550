-- uses: rider_day_scores
SELECT rider_id, date, cluster_id, city, attendance_status, total_hours, tickets_count,
       ecom_orders, bb_orders, pharmacy_orders, other_orders, n_order_count, delivery_sla
FROM rider_day_scores

-- uses: attendance_metrics, order_metrics
SELECT rider_id, date, cluster_id, a.city, attendance_status, total_hours, tickets_count,
       ecom_orders, bb_orders, pharmacy_orders, other_orders, n_order_count, delivery_sla
FROM attendance_metrics a
LEFT JOIN order_metrics USING (rider_id, date, cluster_id)

-- uses: attendance_metrics, order_metrics
SELECT rider_id, cluster_id, city, date, attendance_status, total_hours,
       coalesce(n_order_count / nullif(total_hours, 0), 0) AS order_per_hour,
       n_order_count, ecom_orders, bb_orders, pharmacy_orders, other_orders, delivery_sla,
       coalesce(delivery_sla / nullif(n_order_count, 0), 0) AS percent_delivery_sla,
       tickets_count,
       CASE WHEN attendance_status IN (2, 4) THEN -35
            WHEN attendance_status = 0 AND n_order_count > 0 THEN 10
            ELSE 0 END AS attendance_bonus,
       (20 * order_per_hour + 50 * percent_delivery_sla + attendance_bonus) * (1 - tickets_count / 10) + 0.0 AS score
FROM (
  SELECT rider_id, cluster_id, date, tickets_count, coalesce(a.city, '0') AS city,
         coalesce(COLUMNS('^(attendance_status|total_hours|n_order_count|.*_orders|delivery_sla)$'), 0) AS '\1'
  FROM attendance_metrics a
  LEFT JOIN order_metrics USING (rider_id, date, cluster_id))

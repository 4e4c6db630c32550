-- uses: order_metrics, attendance_metrics
SELECT o.rider_id, o.date,
       CASE WHEN c.cluster_id IS NULL THEN 'home_not_rated'
            WHEN a.rider_id IS NULL THEN 'no_attendance'
            ELSE 'other_cluster' END AS reason,
       o.cluster_id AS order_cluster_id, r.cluster_id AS home_cluster_id,
       order_completed, n_order_count, delivery_sla
FROM (FROM order_metrics ANTI JOIN attendance_metrics USING (rider_id, date, cluster_id)) o
JOIN riders r ON r.id = o.rider_id
LEFT JOIN rated_clusters c ON c.cluster_id = r.cluster_id
LEFT JOIN standing_attendance a ON a.rider_id = o.rider_id AND a.date = o.date

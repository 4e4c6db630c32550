-- uses: attendance_metrics
SELECT rider_id, date, rider_name, cluster_id, cluster_name, city, role, attendance_status FROM attendance_metrics

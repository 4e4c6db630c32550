-- uses: order_metrics
SELECT rider_id, date, cluster_id, cluster_name FROM order_metrics

-- uses: dated_orders, active_riders, rated_clusters, outlets
SELECT order_id, rider_id, date, cluster_id, seller_id, chain_id, outlet_name, source, sla_limit, minutes
FROM dated_orders
JOIN outlets USING (seller_id)
WHERE date IS NOT NULL
  AND (status < 6 OR status = 8)
  AND is_real_outlet
  AND rider_id IN (SELECT rider_id FROM active_riders)
  AND cluster_id IN (SELECT cluster_id FROM rated_clusters)

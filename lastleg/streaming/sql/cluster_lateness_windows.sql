-- Orders and misses per cluster and sliding hour.
-- uses: dated_orders, outlets
SELECT cluster_id, window_start, count(*) AS orders,
       count(*) FILTER (minutes IS NULL OR minutes > coalesce(sla_limit, 60)) AS missed_orders,
       orders >= 5 AND 2 * missed_orders >= orders AS alert
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, scheduled_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM dated_orders)
LEFT JOIN outlets USING (seller_id)
WHERE cluster_id IS NOT NULL AND scheduled_time IS NOT NULL AND (status < 6 OR status = 8) AND source <> 9
GROUP BY cluster_id, window_start

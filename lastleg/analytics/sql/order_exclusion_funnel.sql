-- uses: dated_orders, active_riders, rated_clusters, outlets
WITH outcomes AS (
  SELECT date,
         CASE WHEN date IS NULL THEN 'no_time'
              WHEN (status < 6 OR status = 8) IS NOT TRUE THEN 'status'
              WHEN (rider_id IN (SELECT rider_id FROM active_riders)) IS NOT TRUE THEN 'rider'
              WHEN (cluster_id IN (SELECT cluster_id FROM rated_clusters)) IS NOT TRUE THEN 'cluster'
              WHEN (seller_id IN (SELECT seller_id FROM outlets WHERE is_real_outlet)) IS NOT TRUE THEN 'seller'
              ELSE 'eligible' END AS outcome
  FROM dated_orders
)
SELECT date, outcome, count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM outcomes
GROUP BY date, outcome

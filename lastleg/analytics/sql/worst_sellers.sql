-- uses: classed_orders
WITH totals AS (
  SELECT cluster_id, seller_id, outlet_name, count(*) AS orders,
         count(*) FILTER (NOT on_time) AS missed_orders,
         missed_orders / orders AS missed_share,
         count(DISTINCT rider_id) FILTER (NOT on_time) AS riders_hit
  FROM classed_orders
  WHERE on_time IS NOT NULL
  GROUP BY cluster_id, seller_id, outlet_name
)
SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY missed_orders DESC, orders, seller_id))::INT AS place,
       * EXCLUDE (cluster_id)
FROM totals
WHERE missed_orders > 0
QUALIFY place <= 10

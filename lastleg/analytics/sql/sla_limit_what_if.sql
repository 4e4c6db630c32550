-- uses: classed_orders
WITH tried AS (
  SELECT chain_id, candidate_limit, count(*) AS orders,
         count(*) FILTER (minutes <= candidate_limit) AS within_limit,
         within_limit / orders AS share,
         within_limit - count(*) FILTER (on_time) AS gained
  FROM (SELECT *, unnest([30, 45, 60, 75, 90, 120]) AS candidate_limit FROM classed_orders)
  WHERE on_time IS NOT NULL AND chain_id IS NOT NULL
  GROUP BY chain_id, candidate_limit
)
SELECT *, candidate_limit IS NOT DISTINCT FROM
          min(candidate_limit) FILTER (10 * within_limit >= 9 * orders) OVER (PARTITION BY chain_id) AS recommended
FROM tried

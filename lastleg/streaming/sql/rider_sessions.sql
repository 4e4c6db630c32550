-- Each rider's orders, split wherever more than two hours pass between them.
WITH marked AS (
  SELECT *, scheduled_time > lag(scheduled_time) OVER by_time + INTERVAL 120 MINUTE AS opens
  FROM deliveries
  WHERE rider_id <> 1 AND scheduled_time IS NOT NULL
  WINDOW by_time AS (PARTITION BY rider_id ORDER BY scheduled_time)
)
SELECT rider_id, min(scheduled_time) AS session_start, max(scheduled_time) AS session_end,
       count(*) AS orders, count(delivered_time) AS delivered_orders
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rider_id ORDER BY scheduled_time) AS session FROM marked)
GROUP BY rider_id, session

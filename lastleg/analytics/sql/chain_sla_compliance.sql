-- uses: classed_orders
SELECT chain_id, date, applied_limit, count(*) AS orders,
       count(*) FILTER (on_time) AS on_time_orders,
       count(minutes) FILTER (NOT on_time) AS late_orders,
       count(*) FILTER (minutes IS NULL) AS undelivered_orders,
       on_time_orders / orders AS on_time_share,
       median(minutes::DOUBLE) AS median_minutes,
       coalesce(sum(minutes - applied_limit) FILTER (NOT on_time), 0)::BIGINT AS minutes_over
FROM (SELECT *, coalesce(sla_limit, 60) AS applied_limit FROM classed_orders WHERE on_time IS NOT NULL)
GROUP BY chain_id, date, applied_limit

-- uses: rider_day_scores
SELECT CASE grouping(city, cluster_id, week_start)
         WHEN 0 THEN 'week' WHEN 1 THEN 'cluster' WHEN 3 THEN 'city' ELSE 'total' END AS level,
       city, cluster_id, week_start,
       count(DISTINCT rider_id) AS riders,
       count(*) AS rider_days,
       count(*) FILTER (attendance_status = 0) AS present_days,
       sum(n_order_count) AS n_order_count,
       sum(tickets_count)::BIGINT AS tickets_count,
       sum(n_order_count) / nullif(sum(total_hours), 0) AS order_per_hour,
       sum(delivery_sla) / nullif(sum(n_order_count), 0) AS on_time_share,
       avg(score) AS mean_score
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM rider_day_scores)
GROUP BY ROLLUP (city, cluster_id, week_start)
HAVING count(*) > 0

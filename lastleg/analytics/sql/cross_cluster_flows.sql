-- uses: eligible_orders
SELECT r.cluster_id AS home_cluster_id, o.cluster_id AS order_cluster_id, count(*) AS orders,
       count(DISTINCT o.rider_id) AS riders, count(DISTINCT (o.rider_id, date)) AS rider_days,
       count(*) / sum(count(*)) OVER (PARTITION BY r.cluster_id) AS share
FROM eligible_orders o
JOIN riders r ON r.id = o.rider_id
GROUP BY r.cluster_id, o.cluster_id

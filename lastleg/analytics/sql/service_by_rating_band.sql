-- uses: order_credits, rating_at_order_time
SELECT CASE WHEN rating IS NULL THEN -1 ELSE least(greatest(floor(rating), 0), 4) END::INT AS band,
       count(DISTINCT c.rider_id) AS riders, count(*) AS orders, avg(on_time::INT) AS on_time_share
FROM order_credits c
JOIN rating_at_order_time USING (order_id)
WHERE on_time IS NOT NULL
GROUP BY band

-- Deliveries with their scheduled day and their whole minutes, cut toward zero.
SELECT id AS order_id, * EXCLUDE (id), scheduled_time::DATE AS date,
       (epoch_us(delivered_time) - epoch_us(scheduled_time)) // 60000000 AS minutes
FROM deliveries

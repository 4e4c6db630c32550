-- Tickets with the orders their rider delivered in the two hours before.
SELECT rider_id, date_raised, category_id, id AS order_id, seller_id, delivered_time
FROM tickets
JOIN deliveries USING (rider_id)
WHERE rider_id <> 1 AND date_raised BETWEEN delivered_time AND delivered_time + INTERVAL 2 HOUR

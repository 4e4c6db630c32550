-- uses: dated_orders
SELECT order_id, scheduled_time, delivered_time, minutes FROM dated_orders

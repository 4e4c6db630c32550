-- uses: dated_orders
SELECT order_id, scheduled_time, date FROM dated_orders

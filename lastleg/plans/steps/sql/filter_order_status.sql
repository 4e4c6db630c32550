-- uses: dated_orders
SELECT order_id, rider_id, date, status FROM dated_orders WHERE status < 6 OR status = 8

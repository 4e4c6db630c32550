-- uses: dated_orders, outlets
SELECT order_id, rider_id, date, source, chain_id, outlet_name
FROM dated_orders
JOIN outlets USING (seller_id)
WHERE date BETWEEN DATE '2024-01-30' - 29 AND DATE '2024-01-30'

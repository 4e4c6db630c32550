-- uses: order_metrics
SELECT rider_id, date, order_completed, ecom_orders, bb_orders, pharmacy_orders, other_orders FROM order_metrics

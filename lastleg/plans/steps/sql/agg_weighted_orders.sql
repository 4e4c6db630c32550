-- uses: order_metrics
SELECT rider_id, date, n_order_count, delivery_sla FROM order_metrics

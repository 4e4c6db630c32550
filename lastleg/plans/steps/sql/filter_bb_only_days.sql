-- uses: order_mix_days
SELECT * FROM order_mix_days WHERE bb_orders = total_orders

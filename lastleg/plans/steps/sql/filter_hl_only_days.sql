-- uses: order_mix_days
SELECT * FROM order_mix_days WHERE bb_orders = 0 AND ecom_orders = 0

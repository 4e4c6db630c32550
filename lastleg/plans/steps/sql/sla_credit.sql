-- uses: order_credits
SELECT order_id, on_time, credit FROM order_credits

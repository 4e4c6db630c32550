-- uses: order_credits
SELECT order_id, is_ecom, is_bb, is_pharmacy, is_other, weight FROM order_credits

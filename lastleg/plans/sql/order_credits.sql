-- uses: exact_credits
SELECT order_id, rider_id, date, is_ecom, is_bb, is_pharmacy, is_other,
       weight::DOUBLE AS weight, on_time, credit::DOUBLE AS credit
FROM exact_credits

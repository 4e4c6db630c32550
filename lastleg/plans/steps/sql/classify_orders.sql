-- uses: classed_orders
SELECT order_id, source, chain_id, outlet_name, is_ecom, is_bb, is_pharmacy, is_other FROM classed_orders

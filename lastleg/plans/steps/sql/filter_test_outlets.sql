-- uses: outlets
SELECT id AS order_id, seller_id, outlet_name FROM deliveries JOIN outlets USING (seller_id) WHERE is_real_outlet

-- Eligible orders with their classes and punctuality.
-- uses: eligible_orders, outlets
SELECT e.*,
       coalesce(source = 9 OR is_ecom_outlet, false) AS is_ecom,
       coalesce(e.chain_id = 85, false) AS is_bb,
       coalesce(e.chain_id = 1205, false) AS is_pharmacy,
       NOT (is_ecom OR is_bb OR is_pharmacy) AS is_other,
       CASE WHEN source IS NOT NULL AND NOT is_ecom
            THEN coalesce(minutes <= coalesce(e.sla_limit, 60), false) END AS on_time
FROM eligible_orders e
JOIN outlets USING (seller_id)

-- Eligible orders with their weight and credit as decimals.
-- uses: classed_orders, grocery_weight
SELECT o.*,
       is_other::INT + 0.5 * is_ecom::INT + b * is_bb::INT + is_pharmacy::INT AS weight,
       CASE WHEN on_time AND is_bb AND sla_limit IS NOT NULL THEN b
            WHEN on_time THEN 1
            WHEN is_ecom THEN 0.5
            ELSE 0 END AS credit
FROM (SELECT *, (SELECT b FROM grocery_weight) AS b FROM classed_orders) o

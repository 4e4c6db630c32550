-- Each rider-day's orders of known outlets, and the cohort they put it in.
-- uses: dated_orders, outlets
SELECT rider_id, date, count(*) AS total_orders,
       count(*) FILTER (chain_id = 85) AS bb_orders,
       count(*) FILTER (source = 9 OR is_ecom_outlet) AS ecom_orders,
       CASE WHEN bb_orders = total_orders THEN 'bb'
            WHEN bb_orders = 0 AND ecom_orders = 0 THEN 'hl'
            ELSE 'mixed' END AS cohort
FROM dated_orders
JOIN outlets USING (seller_id)
WHERE rider_id IS NOT NULL AND date IS NOT NULL
GROUP BY rider_id, date

-- uses: dated_orders
SELECT order_id, o.rider_id, o.date, h.date AS rating_date, rating, (o.date - h.date)::INT AS age_days
FROM dated_orders o
ASOF LEFT JOIN (FROM rating_history WHERE rating IS NOT NULL) h ON o.rider_id = h.rider_id AND o.date > h.date

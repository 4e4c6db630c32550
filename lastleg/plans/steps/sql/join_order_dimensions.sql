-- uses: eligible_orders
SELECT order_id, o.rider_id, first_name || ' ' || last_name AS rider_name, city, role,
       o.cluster_id, cluster_name, chain_id, outlet_name, sla_limit
FROM eligible_orders o
JOIN clusters c ON c.id = o.cluster_id
JOIN riders r ON r.id = o.rider_id
LEFT JOIN rider_profiles p ON p.id = r.rider_id

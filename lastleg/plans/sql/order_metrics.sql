-- uses: exact_credits, active_riders, rated_clusters
SELECT d.rider_id, date, first_name || ' ' || last_name AS rider_name, d.cluster_id, cluster_name, city, role,
       d.* EXCLUDE (rider_id, date, cluster_id)
FROM (
  SELECT rider_id, date, arg_min(cluster_id, order_id) AS cluster_id,
         count(*)::INT AS order_completed,
         count_if(is_ecom)::INT AS ecom_orders,
         count_if(is_bb)::INT AS bb_orders,
         count_if(is_pharmacy)::INT AS pharmacy_orders,
         count_if(is_other)::INT AS other_orders,
         sum(weight)::DOUBLE AS n_order_count,
         sum(credit)::DOUBLE AS delivery_sla
  FROM exact_credits
  GROUP BY rider_id, date) d
JOIN rated_clusters c ON c.cluster_id = d.cluster_id
JOIN active_riders r ON r.rider_id = d.rider_id
LEFT JOIN rider_profiles p ON p.id = r.profile_id

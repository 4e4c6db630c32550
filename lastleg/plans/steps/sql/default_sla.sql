-- uses: outlets
SELECT seller_id, chain_id, sla_limit, coalesce(sla_limit, 60) AS applied_limit FROM outlets

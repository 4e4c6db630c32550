-- Every seller with its chain's limit and what its name says about it.
SELECT id AS seller_id, chain_id, outlet_name,
       contains(translate(outlet_name, 'ERSV', 'ersv'), 'reverse') AS is_ecom_outlet,
       NOT contains(translate(outlet_name, 'EST', 'est'), 'test') AS is_real_outlet,
       (SELECT min(delivered_sla) FROM merchant_sla m WHERE m.chain_id = sellers.chain_id) AS sla_limit
FROM sellers

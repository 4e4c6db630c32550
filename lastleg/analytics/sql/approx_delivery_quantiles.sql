-- uses: dated_orders
SELECT chain_id, len(sorted) AS orders,
       sorted[(orders * 50 + 99) // 100] AS p50,
       sorted[(orders * 90 + 99) // 100] AS p90,
       sorted[(orders * 99 + 99) // 100] AS p99
FROM (
  SELECT chain_id, list(minutes ORDER BY minutes) AS sorted
  FROM dated_orders
  JOIN sellers ON sellers.id = seller_id
  WHERE (status < 6 OR status = 8) AND minutes IS NOT NULL
  GROUP BY chain_id)

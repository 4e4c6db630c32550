WITH RECURSIVE pairs AS (
  SELECT rider_id, seller_id, count(*) AS orders
  FROM deliveries
  WHERE rider_id <> 1 AND seller_id IS NOT NULL
  GROUP BY ALL
), links AS (
  FROM pairs QUALIFY orders >= 5 AND 10 * orders >= sum(orders) OVER (PARTITION BY rider_id)
), neighbours AS (
  SELECT DISTINCT a.seller_id, b.seller_id AS other_id FROM links a JOIN links b USING (rider_id)
), reach AS (
  FROM neighbours
  UNION
  SELECT r.seller_id, n.other_id FROM reach r JOIN neighbours n ON n.seller_id = r.other_id
), groups AS (
  SELECT r.seller_id, min(rider_id) AS group_id, count(DISTINCT rider_id) AS group_riders,
         count(DISTINCT other_id) AS group_sellers
  FROM reach r
  JOIN links l ON l.seller_id = r.other_id
  GROUP BY r.seller_id
)
SELECT DISTINCT rider_id, coalesce(group_id, rider_id) AS group_id, coalesce(group_riders, 1) AS group_riders,
       coalesce(group_sellers, 0) AS group_sellers
FROM (SELECT DISTINCT rider_id FROM pairs)
LEFT JOIN links USING (rider_id)
LEFT JOIN groups USING (seller_id)

WITH old AS (
  WITH deliveries AS (FROM main.deliveries WHERE (recorded_at >= TIMESTAMP '2024-01-31 03:00:00') IS NOT TRUE),
       attendance AS (FROM main.attendance WHERE (recorded_at >= TIMESTAMP '2024-01-31 03:00:00') IS NOT TRUE),
       tickets AS (FROM main.tickets WHERE (recorded_at >= TIMESTAMP '2024-01-31 03:00:00') IS NOT TRUE)
  SELECT * FROM ({history_to_business_date})
), new AS ({history_to_business_date})
SELECT rider_id, date, CASE WHEN o.count IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.score AS old_score, n.score AS new_score,
       o.count AS old_count, n.count AS new_count,
       o.weighted_score AS old_weighted_score, n.weighted_score AS new_weighted_score,
       o.rating AS old_rating, n.rating AS new_rating
FROM new n
LEFT JOIN old o USING (rider_id, date)
WHERE (o.score, o.count, o.weighted_score, o.rating) IS DISTINCT FROM (n.score, n.count, n.weighted_score, n.rating)

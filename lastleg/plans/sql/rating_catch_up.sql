-- uses: catch_up_days as backfill_days, rating_backfill
WITH kept AS (
  SELECT *, date BETWEEN DATE '2024-01-29' AND DATE '2024-02-10'
            AND NOT EXISTS (FROM backfill_days n WHERE n.rider_id = h.rider_id AND n.date = h.date + 1) AS revisited
  FROM rating_history h
  ANTI JOIN backfill_days USING (rider_id, date)
)
SELECT * FROM rating_backfill
UNION ALL
SELECT * EXCLUDE (revisited) FROM kept WHERE NOT revisited
UNION ALL
SELECT * EXCLUDE (revisited) REPLACE (
  (round_even(order_per_hour::DOUBLE * 10, 0) / 10)::DECIMAL(5, 2) AS order_per_hour,
  (round_even(delivery_sla::DOUBLE * 10, 0) / 10)::DECIMAL(5, 2) AS delivery_sla,
  (round_even(percent_delivery_sla::DOUBLE * 10, 0) / 10)::DECIMAL(5, 2) AS percent_delivery_sla,
  (round_even(score::DOUBLE * 10, 0) / 10)::DECIMAL(5, 2) AS score,
  (round_even(weighted_score::DOUBLE * 10, 0) / 10)::DECIMAL(5, 2) AS weighted_score,
  CASE WHEN weighted_score IS NOT NULL
       THEN round_even(5 * ((least(weighted_score::DOUBLE, 180) + 35) / 215) * 10, 0) / 10
  END::DECIMAL(5, 2) AS rating)
FROM kept
WHERE revisited

-- The rows that one run per date leaves for the given scored days, by scenario.
-- uses: backfill_days
WITH RECURSIVE state (scenario, rider_id, date, exact_w, w, c) AS (
  SELECT scenario, rider_id, date - 1, stored_w, stored_w, stored_c
  FROM backfill_days d
  WHERE NOT EXISTS (FROM backfill_days p
                    WHERE p.scenario = d.scenario AND p.rider_id = d.rider_id AND p.date = d.date - 1)
  UNION ALL
  SELECT d.scenario, d.rider_id, d.date,
         CASE WHEN w IS NULL OR c IS NULL THEN score
              WHEN attendance_status IN (1, 3, 5) THEN w
              WHEN c >= 3 THEN w * 0.7::DOUBLE + score * 0.3::DOUBLE
              ELSE (score + w * c) / (1 + c) END AS smoothed,
         round_even(smoothed * 10, 0) / 10,
         CASE WHEN w IS NULL OR c IS NULL THEN 0 WHEN attendance_status IN (1, 3, 5) THEN c ELSE c + 1 END
  FROM state s
  JOIN backfill_days d ON d.scenario = s.scenario AND d.rider_id = s.rider_id AND d.date = s.date + 1
), rated AS (
  SELECT *, CASE WHEN date = last_run
                   OR lead(date) OVER (PARTITION BY scenario, rider_id ORDER BY date) = date + 1
                 THEN exact_w ELSE w END AS rated_w
  FROM backfill_days
  JOIN state USING (scenario, rider_id, date)
)
SELECT scenario, rider_id, cluster_id, city, date, attendance_status,
       round(round_even(total_hours * 10, 0) / 10)::INT AS total_hours,
       (round_even(order_per_hour * 10, 0) / 10)::DECIMAL(5, 2) AS order_per_hour,
       round(round_even(n_order_count * 10, 0) / 10)::INT AS n_order_count,
       ecom_orders, bb_orders, pharmacy_orders, other_orders,
       (round_even(delivery_sla * 10, 0) / 10)::DECIMAL(5, 2) AS delivery_sla,
       (round_even(percent_delivery_sla * 10, 0) / 10)::DECIMAL(5, 2) AS percent_delivery_sla,
       tickets_count,
       (round_even(score * 10, 0) / 10)::DECIMAL(5, 2) AS score,
       c AS count,
       w::DECIMAL(5, 2) AS weighted_score,
       (round_even(5 * ((least(rated_w, 180) + 35) / 215) * 10, 0) / 10)::DECIMAL(5, 2) AS rating
FROM rated

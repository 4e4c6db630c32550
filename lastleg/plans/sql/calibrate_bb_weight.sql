-- Rounds in integers, counting attendance in half days and efficiencies in ten-thousandths.
-- uses: calibration_cohort_days
WITH totals AS (
  SELECT sum(total_orders) FILTER (cohort = 'bb') AS bb,
         sum((2 * attendance_weight)::INT) FILTER (cohort = 'bb') AS bb_halves,
         sum(total_orders) FILTER (cohort = 'hl') AS hl,
         sum((2 * attendance_weight)::INT) FILTER (cohort = 'hl') AS hl_halves,
         (40000 * bb + bb_halves) // nullif(2 * bb_halves, 0) AS bb_rate,
         (40000 * hl + hl_halves) // nullif(2 * hl_halves, 0) AS hl_rate
  FROM calibration_cohort_days
  WHERE date BETWEEN DATE '2024-01-30' - 29 AND DATE '2024-01-30'
)
SELECT bb::BIGINT AS bb_orders, bb_halves / 2 AS bb_attendance, bb_rate / 10000 AS bb_eff,
       hl::BIGINT AS hl_orders, hl_halves / 2 AS hl_attendance, hl_rate / 10000 AS hl_eff,
       ((200 * hl_rate + bb_rate) // nullif(2 * bb_rate, 0)) / 100 AS bb_weight,
       coalesce(bb_weight, 0.75) AS applied_weight
FROM totals

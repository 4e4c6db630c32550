-- Rounds in integers, counting attendance in half days and efficiencies in ten-thousandths.
-- uses: calibration_cohort_days
WITH totals AS (
  SELECT w.date,
         count(*) FILTER (cohort = 'bb') AS bb_days,
         count(*) FILTER (cohort = 'hl') AS hl_days,
         sum((2 * attendance_weight)::INT) FILTER (cohort = 'bb') AS bb_halves,
         sum((2 * attendance_weight)::INT) FILTER (cohort = 'hl') AS hl_halves,
         (40000 * sum(total_orders) FILTER (cohort = 'bb') + bb_halves) // nullif(2 * bb_halves, 0) AS bb_rate,
         (40000 * sum(total_orders) FILTER (cohort = 'hl') + hl_halves) // nullif(2 * hl_halves, 0) AS hl_rate
  FROM (SELECT DISTINCT date FROM calibration_cohort_days) w
  JOIN calibration_cohort_days d ON d.date BETWEEN w.date - 29 AND w.date
  GROUP BY w.date
)
SELECT date, bb_days, hl_days, bb_rate / 10000 AS bb_eff, hl_rate / 10000 AS hl_eff,
       ((200 * hl_rate + bb_rate) // nullif(2 * bb_rate, 0)) / 100 AS bb_weight
FROM totals

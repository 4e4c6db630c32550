-- Every stored row's rebuilt state under each smoothing factor.
WITH RECURSIVE days AS (
  SELECT rider_id, date, coalesce(score::DOUBLE, 0) AS s, coalesce(attendance_status IN (1, 3, 5), false) AS is_off
  FROM rating_history
), state (factor_tenths, rider_id, date, exact_w, w, c) AS (
  SELECT unnest(range(1, 10))::INT, rider_id, date, s, round_even(s * 10, 0) / 10 + 0.0, 0
  FROM days d
  WHERE NOT EXISTS (FROM days p WHERE p.rider_id = d.rider_id AND p.date = d.date - 1)
  UNION ALL
  SELECT factor_tenths, d.rider_id, d.date,
         CASE WHEN is_off THEN w
              WHEN c >= 3 THEN w * (1 - factor_tenths / 10) + s * (factor_tenths / 10)
              ELSE (s + w * c) / (1 + c) END AS smoothed,
         round_even(smoothed * 10, 0) / 10 + 0.0,
         CASE WHEN is_off THEN c ELSE c + 1 END
  FROM state p
  JOIN days d ON d.rider_id = p.rider_id AND d.date = p.date + 1
)
SELECT * FROM state

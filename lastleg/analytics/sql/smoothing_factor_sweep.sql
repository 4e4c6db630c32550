-- uses: resmoothed_states
WITH errors AS (
  SELECT factor_tenths, h.score - w::DECIMAL(7, 2) AS error
  FROM rating_history h
  JOIN resmoothed_states p ON p.rider_id = h.rider_id AND p.date = h.date - 1
  WHERE h.score IS NOT NULL AND coalesce(attendance_status, 0) NOT IN (1, 3, 5) AND c >= 3
), factors AS (
  SELECT factor_tenths::INT AS factor_tenths, count(error) AS rider_days,
         avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
  FROM range(1, 10) f (factor_tenths)
  LEFT JOIN errors USING (factor_tenths)
  GROUP BY ALL
)
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, factor_tenths) = 1 AS is_best FROM factors

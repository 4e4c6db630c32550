-- uses: dated_orders
SELECT date, count(*) AS orders, date + 1 AS run_date, date - 1 AS state_date, date - 29 AS calibration_start
FROM dated_orders
WHERE date IS NOT NULL
GROUP BY date

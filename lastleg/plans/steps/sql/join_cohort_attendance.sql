-- uses: calibration_cohort_days
SELECT cohort, rider_id, date, total_orders, attendance_weight
FROM calibration_cohort_days
WHERE cohort <> 'mixed' AND date BETWEEN DATE '2024-01-30' - 29 AND DATE '2024-01-30'

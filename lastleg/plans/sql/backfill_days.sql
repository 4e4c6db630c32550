-- The scored days of the reporting period. None has a stored state to start from.
-- uses: rider_day_scores
SELECT 'current' AS scenario, * EXCLUDE (attendance_bonus), NULL::DOUBLE AS stored_w, NULL::INT AS stored_c,
       DATE '2024-02-11' AS last_run
FROM rider_day_scores
WHERE date BETWEEN DATE '2023-12-30' AND last_run

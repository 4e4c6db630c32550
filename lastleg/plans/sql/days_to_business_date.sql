-- The scored days from the start of the reporting period to the business date.
-- uses: rider_day_scores
SELECT 'current' AS scenario, * EXCLUDE (attendance_bonus), NULL::DOUBLE AS stored_w, NULL::INT AS stored_c,
       DATE '2024-01-30' AS last_run
FROM rider_day_scores
WHERE date BETWEEN DATE '2023-12-30' AND last_run

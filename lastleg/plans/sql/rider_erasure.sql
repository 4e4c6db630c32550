-- Each table's rows per day before and after the riders with closed accounts are erased, and the ids that remain.
WITH closed AS (
    SELECT id, rider_id AS profile FROM riders WHERE status = 0 AND id <> 1
), dated AS (
    SELECT 'deliveries' AS table_name, scheduled_time::DATE AS date, rider_id FROM deliveries
    UNION ALL SELECT 'attendance', attendancedate, rider_id FROM attendance
    UNION ALL SELECT 'tickets', date_raised::DATE, rider_id FROM tickets
    UNION ALL SELECT 'rating_history', date, rider_id FROM rating_history
    UNION ALL SELECT 'rider_changes', NULL, rider_id FROM rider_changes
    UNION ALL SELECT 'riders', NULL, id FROM riders
), marked AS (
    SELECT table_name, date, rider_id AS id, EXISTS (FROM closed WHERE closed.id = dated.rider_id) AS erased FROM dated
    UNION ALL
    SELECT 'rider_profiles', NULL, p.id,
           EXISTS (FROM closed WHERE profile = p.id)
           AND NOT EXISTS (FROM riders r ANTI JOIN closed USING (id) WHERE r.rider_id = p.id)
    FROM rider_profiles p
)
SELECT table_name, date,
       count(*) AS rows_before,
       count(*) FILTER (NOT erased OR table_name = 'deliveries') AS rows_after,
       count(DISTINCT id) FILTER (NOT erased) AS ids_after
FROM marked
GROUP BY table_name, date

-- uses: standing_attendance, active_riders, rated_clusters, dated_tickets
SELECT rider_id, date, first_name || ' ' || last_name AS rider_name, cluster_id, cluster_name, city, role,
       status AS attendance_status,
       coalesce(complaints, 0)::INT AS tickets_count,
       -10 * tickets_count AS tickets,
       CASE WHEN hours IS NULL OR hours BETWEEN 4 AND 13 THEN hours
            WHEN shift_type = 0 THEN 4
            WHEN shift_type = 2 THEN 11
            ELSE 9 END AS total_hours
FROM standing_attendance
JOIN active_riders r USING (rider_id)
JOIN rated_clusters USING (cluster_id)
LEFT JOIN (SELECT rider_id, date, count(*) AS complaints FROM dated_tickets WHERE counted GROUP BY ALL)
  USING (rider_id, date)
LEFT JOIN rider_profiles p ON p.id = r.profile_id

-- The marked days on which a rider was active in a rated cluster, under that day's home cluster.
-- uses: standing_attendance, real_riders, rated_clusters, dated_tickets
WITH accounts AS (
  SELECT a.*, r.profile_id,
         CASE WHEN c.id IS NULL THEN r.cluster_id ELSE c.cluster_id END AS cluster_id,
         CASE WHEN c.id IS NULL THEN r.status ELSE c.status END AS rider_status
  FROM standing_attendance a
  JOIN real_riders r ON r.rider_id = a.rider_id
  LEFT JOIN rider_changes c ON c.rider_id = a.rider_id AND c.effective_at::DATE <= a.date
  QUALIFY row_number() OVER (PARTITION BY a.rider_id, a.date ORDER BY c.effective_at DESC, c.id DESC) = 1
)
SELECT rider_id, date, cluster_id, city, status AS attendance_status,
       (SELECT count(*) FROM dated_tickets t WHERE counted AND t.rider_id = a.rider_id AND t.date = a.date)::INT
         AS tickets_count,
       CASE WHEN hours IS NULL OR hours BETWEEN 4 AND 13 THEN hours
            WHEN shift_type = 0 THEN 4
            WHEN shift_type = 2 THEN 11
            ELSE 9 END AS total_hours
FROM accounts a
JOIN rated_clusters USING (cluster_id)
LEFT JOIN rider_profiles p ON p.id = a.profile_id
WHERE rider_status = 1

-- uses: attendance_metrics
SELECT rider_id, date,
       CASE WHEN h.status IS NULL THEN 'missing' WHEN a.status IS NULL THEN 'surplus' ELSE 'stale' END AS finding,
       h.cluster_id AS stored_cluster_id, a.cluster_id AS source_cluster_id,
       h.status AS stored_status, a.status AS source_status
FROM (SELECT rider_id, date, cluster_id, coalesce(attendance_status, 0) AS status FROM rating_history) h
FULL JOIN (SELECT rider_id, date, cluster_id, coalesce(attendance_status, 0) AS status FROM attendance_metrics) a
  USING (rider_id, date)
WHERE date BETWEEN DATE '2024-01-29' - 29 AND DATE '2024-01-29'
  AND (h.cluster_id IS DISTINCT FROM a.cluster_id OR h.status IS DISTINCT FROM a.status)

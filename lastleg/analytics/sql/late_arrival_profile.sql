WITH events (table_name, date, recorded_at) AS (
  SELECT 'deliveries', scheduled_time::DATE, recorded_at FROM deliveries
  UNION ALL SELECT 'attendance', attendancedate, recorded_at FROM attendance
  UNION ALL SELECT 'tickets', date_raised::DATE, recorded_at FROM tickets
), counts AS (
  SELECT table_name, greatest((recorded_at - INTERVAL 3 HOUR)::DATE - date, 0)::INT AS missed_runs, count(*) AS events
  FROM events
  WHERE date IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(events) OVER (PARTITION BY table_name ORDER BY missed_runs)
          / sum(events) OVER (PARTITION BY table_name) AS arrived_share
FROM counts

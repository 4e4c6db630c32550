WITH cells AS (
  SELECT 'deliveries' AS table_name, scheduled_time::DATE AS date, [UNPACK(COLUMNS(*)::VARCHAR)] AS row_values
  FROM deliveries
  UNION ALL SELECT 'attendance', attendancedate, [UNPACK(COLUMNS(*)::VARCHAR)] FROM attendance
  UNION ALL SELECT 'tickets', date_raised::DATE, [UNPACK(COLUMNS(*)::VARCHAR)] FROM tickets
  UNION ALL SELECT 'riders', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM riders
  UNION ALL SELECT 'rider_profiles', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM rider_profiles
  UNION ALL SELECT 'sellers', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM sellers
  UNION ALL SELECT 'merchant_sla', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM merchant_sla
  UNION ALL SELECT 'clusters', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM clusters
  UNION ALL SELECT 'ticket_categories', NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM ticket_categories
)
SELECT table_name, date, count(*) AS row_count, sum(len(row_values) - list_count(row_values))::BIGINT AS null_cells
FROM cells
GROUP BY ALL

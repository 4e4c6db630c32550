SELECT *
FROM (SELECT 'deliveries' AS table_name, id, rider_id, scheduled_time::DATE AS date FROM deliveries
      UNION ALL
      SELECT 'attendance', id, rider_id, attendancedate FROM attendance)
WHERE date BETWEEN DATE '2024-01-30' - 29 AND DATE '2024-01-30'

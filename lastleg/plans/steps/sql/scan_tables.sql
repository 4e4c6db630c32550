WITH counts AS (
  SELECT 'deliveries' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM deliveries
  UNION ALL BY NAME
  SELECT 'attendance' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM attendance
  UNION ALL BY NAME
  SELECT 'tickets' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM tickets
  UNION ALL BY NAME
  SELECT 'riders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM riders
  UNION ALL BY NAME
  SELECT 'rider_profiles' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM rider_profiles
  UNION ALL BY NAME
  SELECT 'sellers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sellers
  UNION ALL BY NAME
  SELECT 'merchant_sla' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM merchant_sla
  UNION ALL BY NAME
  SELECT 'clusters' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM clusters
  UNION ALL BY NAME
  SELECT 'ticket_categories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ticket_categories
)
SELECT table_name, column_name, filled_rows, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_rows)

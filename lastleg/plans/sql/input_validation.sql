WITH counts AS (
  SELECT 'deliveries' AS table_name,
         count(*) FILTER (rider_id IS NULL) AS null_rider_id,
         count(rider_id) FILTER (rider_id NOT IN (SELECT id FROM riders)) AS unknown_rider_id,
         count(*) FILTER (seller_id IS NULL) AS null_seller_id,
         count(seller_id) FILTER (seller_id NOT IN (SELECT id FROM sellers)) AS unknown_seller_id,
         count(*) FILTER (cluster_id IS NULL) AS null_cluster_id,
         count(cluster_id) FILTER (cluster_id NOT IN (SELECT id FROM clusters)) AS unknown_cluster_id,
         count(*) FILTER (scheduled_time IS NULL) AS null_day,
         count(*) FILTER (delivered_time < scheduled_time) AS negative_duration
  FROM deliveries
  UNION ALL BY NAME
  SELECT 'attendance' AS table_name,
         count(*) FILTER (rider_id IS NULL) AS null_rider_id,
         count(rider_id) FILTER (rider_id NOT IN (SELECT id FROM riders)) AS unknown_rider_id,
         count(*) FILTER (attendancedate IS NULL) AS null_day,
         count(rider_id) FILTER (attendancedate IS NOT NULL AND entry > 1) AS repeated_key
  FROM (SELECT *, row_number() OVER (PARTITION BY rider_id, attendancedate) AS entry FROM attendance)
  UNION ALL BY NAME
  SELECT 'tickets' AS table_name,
         count(*) FILTER (rider_id IS NULL) AS null_rider_id,
         count(rider_id) FILTER (rider_id NOT IN (SELECT id FROM riders)) AS unknown_rider_id,
         count(*) FILTER (category_id IS NULL) AS null_category_id,
         count(category_id) FILTER (category_id NOT IN (SELECT id FROM ticket_categories)) AS unknown_category_id,
         count(*) FILTER (date_raised IS NULL) AS null_day
  FROM tickets
  UNION ALL BY NAME
  SELECT 'riders' AS table_name,
         count(*) FILTER (rider_id IS NULL) AS null_rider_id,
         count(rider_id) FILTER (rider_id NOT IN (SELECT id FROM rider_profiles)) AS unknown_rider_id,
         count(*) FILTER (cluster_id IS NULL) AS null_cluster_id,
         count(cluster_id) FILTER (cluster_id NOT IN (SELECT id FROM clusters)) AS unknown_cluster_id
  FROM riders
  UNION ALL BY NAME
  SELECT 'merchant_sla' AS table_name, count(chain_id) - count(DISTINCT chain_id) AS repeated_key
  FROM merchant_sla
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE violations)

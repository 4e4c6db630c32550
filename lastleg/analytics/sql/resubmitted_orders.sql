SELECT id AS order_id, min(id) OVER copies AS original_id, (row_number() OVER copies)::INT AS copy_no,
       rider_id, seller_id, scheduled_time::DATE AS date
FROM deliveries
WHERE rider_id IS NOT NULL AND seller_id IS NOT NULL AND scheduled_time IS NOT NULL
WINDOW copies AS (
  PARTITION BY rider_id, seller_id, scheduled_time, cluster_id, source, status, delivered_time ORDER BY id)
QUALIFY copy_no > 1

-- The spells in which a rider's home cluster and status stayed the same.
WITH standing AS (
  SELECT * FROM rider_changes
  WHERE rider_id IS NOT NULL AND effective_at IS NOT NULL
  QUALIFY id = max(id) OVER (PARTITION BY rider_id, effective_at)
), starts AS (
  SELECT * FROM standing
  WINDOW in_time AS (PARTITION BY rider_id ORDER BY effective_at)
  QUALIFY row_number() OVER in_time = 1
       OR cluster_id IS DISTINCT FROM lag(cluster_id) OVER in_time
       OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT rider_id, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY rider_id ORDER BY effective_at) AS valid_to, cluster_id, status
FROM starts

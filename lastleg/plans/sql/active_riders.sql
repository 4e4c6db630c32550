-- The riders whose orders count.
SELECT id AS rider_id, rider_id AS profile_id, cluster_id
FROM riders
WHERE status = 1 AND id <> 1

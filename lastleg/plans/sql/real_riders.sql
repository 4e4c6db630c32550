-- Every rider but the placeholder, whatever their status.
SELECT id AS rider_id, rider_id AS profile_id, cluster_id, status FROM riders WHERE id <> 1

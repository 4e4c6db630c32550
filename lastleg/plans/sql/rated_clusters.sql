-- The clusters whose work is rated.
SELECT id AS cluster_id, cluster_name
FROM clusters
WHERE id NOT IN (1, 19)
  AND NOT regexp_matches(
    translate(cluster_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    'test|hub|helper|snapdeal')

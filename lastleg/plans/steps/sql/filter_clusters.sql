-- uses: rated_clusters
SELECT id AS order_id, cluster_id, cluster_name FROM deliveries JOIN rated_clusters USING (cluster_id)

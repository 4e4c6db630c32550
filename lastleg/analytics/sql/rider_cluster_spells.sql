WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY date)
            - row_number() OVER (PARTITION BY rider_id, cluster_id ORDER BY date) AS run
  FROM rating_history
)
SELECT rider_id, (row_number() OVER spells)::INT AS spell_no, cluster_id, min(date) AS valid_from,
       lead(min(date)) OVER spells AS valid_to, max(date) AS last_seen, count(*)::INT AS stored_days
FROM runs
GROUP BY rider_id, cluster_id, run
WINDOW spells AS (PARTITION BY rider_id ORDER BY min(date))

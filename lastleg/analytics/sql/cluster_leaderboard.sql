WITH scored AS (
  SELECT *, count(*) OVER (PARTITION BY cluster_id, date) AS riders,
         row_number() OVER (PARTITION BY cluster_id, date ORDER BY weighted_score DESC, rider_id) AS top,
         row_number() OVER (PARTITION BY cluster_id, date ORDER BY weighted_score, rider_id) AS bottom
  FROM rating_history
  WHERE weighted_score IS NOT NULL
)
SELECT cluster_id, date, side, place::INT AS place, rider_id, weighted_score, rating, riders
FROM (UNPIVOT scored ON top, bottom INTO NAME side VALUE place)
WHERE place <= 3

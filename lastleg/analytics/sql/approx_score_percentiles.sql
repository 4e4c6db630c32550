SELECT rider_id, date, city, weighted_score,
       CASE WHEN weighted_score IS NOT NULL
            THEN (rank() OVER by_score - 1 + count(*) OVER by_score) / 2
                 / count(weighted_score) OVER (PARTITION BY city) END AS percentile
FROM rating_history
WINDOW by_score AS (PARTITION BY city ORDER BY weighted_score NULLS LAST)

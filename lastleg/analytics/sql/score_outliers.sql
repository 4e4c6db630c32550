-- Works in whole hundredths, whose halves and quarters are exact as doubles.
WITH centred AS (
  SELECT *, date_trunc('week', date) AS week, (score * 100)::BIGINT::DOUBLE AS cents,
         median((score * 100)::BIGINT::DOUBLE) OVER (PARTITION BY cluster_id, date_trunc('week', date)) AS middle
  FROM rating_history
  WHERE attendance_status = 0 AND score IS NOT NULL
), spread AS (
  SELECT *, count(*) OVER weeks AS peers, median(abs(cents - middle)) OVER weeks AS distance
  FROM centred
  WINDOW weeks AS (PARTITION BY cluster_id, week)
)
SELECT rider_id, date, cluster_id, score, peers, middle / 100 AS median_score, distance / 100 AS mad,
       (cents - middle) / distance AS deviation
FROM spread
WHERE peers >= 5 AND distance > 0 AND abs(cents - middle) > 5 * distance

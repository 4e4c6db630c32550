WITH banded AS (
  SELECT rider_id, date, city, least(greatest(floor(rating), 0), 4)::INT AS band
  FROM rating_history
  WHERE rating IS NOT NULL
), moves AS (
  SELECT s.city, s.band AS from_band, coalesce(e.band, -1) AS to_band, count(*) AS rider_days
  FROM banded s
  LEFT JOIN banded e ON e.rider_id = s.rider_id AND e.date = s.date + 7
  WHERE s.date + 7 <= (SELECT max(date) FROM rating_history)
  GROUP BY ALL
)
SELECT *, rider_days / sum(rider_days) OVER (PARTITION BY city, from_band) AS share FROM moves

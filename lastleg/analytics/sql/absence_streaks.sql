-- uses: standing_attendance
WITH away AS (
  SELECT *, lag(date) OVER (PARTITION BY rider_id ORDER BY date) IS DISTINCT FROM date - 1 AS starts
  FROM standing_attendance
  WHERE status BETWEEN 1 AND 5
), streaks AS (
  SELECT rider_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS absent_days
  FROM (SELECT *, count_if(starts) OVER (PARTITION BY rider_id ORDER BY date) AS run FROM away)
  WHERE status IN (2, 4)
  GROUP BY rider_id, run
)
SELECT *,
       (SELECT count(*)::INT FROM away a
        WHERE a.rider_id = s.rider_id AND date BETWEEN first_date AND last_date AND status IN (1, 3, 5)) AS off_days,
       EXISTS (FROM standing_attendance a WHERE a.rider_id = s.rider_id AND date > last_date AND status = 0) AS returned
FROM streaks s
WHERE absent_days >= 3

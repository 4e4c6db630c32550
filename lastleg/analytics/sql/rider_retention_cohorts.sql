-- uses: standing_attendance
WITH weeks AS (
  SELECT *, min(week) OVER (PARTITION BY rider_id) AS cohort_week
  FROM (SELECT DISTINCT rider_id, date_trunc('week', date)::DATE AS week
        FROM standing_attendance WHERE status = 0 AND rider_id <> 1)
), grid AS (
  SELECT *, unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INT AS week_no
  FROM (SELECT cohort_week, count(DISTINCT rider_id) AS cohort_riders FROM weeks GROUP BY ALL)
)
SELECT g.cohort_week, week_no, cohort_riders, count(rider_id) AS present_riders,
       count(rider_id) / cohort_riders AS retention
FROM grid g
LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND w.week = g.cohort_week + 7 * week_no
GROUP BY g.cohort_week, week_no, cohort_riders

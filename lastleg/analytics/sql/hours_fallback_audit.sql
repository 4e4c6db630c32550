-- uses: standing_attendance
SELECT r.cluster_id, CASE shift_type WHEN 0 THEN 4 WHEN 2 THEN 11 ELSE 9 END AS default_hours,
       count(*) AS present_days,
       count(*) FILTER (hours IS NULL) AS missing_days,
       count(*) FILTER (hours < 4) AS short_days,
       count(*) FILTER (hours > 13) AS long_days,
       (short_days + long_days) / present_days AS fallback_share,
       avg(hours) FILTER (hours BETWEEN 4 AND 13) AS mean_plausible_hours
FROM standing_attendance a
JOIN riders r ON r.id = a.rider_id
LEFT JOIN rider_profiles p ON p.id = r.rider_id
WHERE a.status = 0
GROUP BY r.cluster_id, default_hours

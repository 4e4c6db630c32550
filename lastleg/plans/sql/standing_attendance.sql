-- The marking that stands for each rider and date.
SELECT rider_id, attendancedate AS date, status, total_working_hours AS hours
FROM attendance
WHERE rider_id IS NOT NULL AND attendancedate IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY rider_id, attendancedate)

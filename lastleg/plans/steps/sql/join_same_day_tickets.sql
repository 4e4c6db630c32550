-- uses: standing_attendance, dated_tickets
SELECT rider_id, date, category_id, category, nullif(count(date_raised), 0) AS tickets
FROM standing_attendance
LEFT JOIN dated_tickets USING (rider_id, date)
GROUP BY ALL

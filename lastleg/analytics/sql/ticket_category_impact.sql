-- uses: dated_tickets, rider_day_scores
SELECT category_id, category, counted, count(*) AS tickets, count(s.rider_id) AS matched_tickets,
       count(DISTINCT s.rider_id) AS riders,
       coalesce(sum((20 * order_per_hour + 50 * percent_delivery_sla + attendance_bonus) / 10) FILTER (counted), 0)
         AS points_lost
FROM dated_tickets t
LEFT JOIN rider_day_scores s ON s.rider_id = t.rider_id AND s.date = t.date
GROUP BY ALL

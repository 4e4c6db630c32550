-- uses: rider_day_scores
SELECT t.rider_id, t.date, t.score - y.score AS score_change,
       20 * f * (t.order_per_hour - y.order_per_hour) + 0.0 AS productivity_effect,
       50 * f * (t.percent_delivery_sla - y.percent_delivery_sla) + 0.0 AS punctuality_effect,
       f * (t.attendance_bonus - y.attendance_bonus) + 0.0 AS attendance_effect,
       (20 * t.order_per_hour + 50 * t.percent_delivery_sla + t.attendance_bonus)
         * (t.tickets_count - y.tickets_count) / -10 + 0.0 AS ticket_effect
FROM rider_day_scores t
JOIN (SELECT *, 1 - tickets_count / 10 AS f FROM rider_day_scores) y ON y.rider_id = t.rider_id AND y.date = t.date - 1

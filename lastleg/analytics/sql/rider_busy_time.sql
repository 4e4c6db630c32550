-- Each order adds the time it reaches beyond all that started before it.
-- uses: dated_orders, standing_attendance
WITH spans AS (
  SELECT order_id, rider_id, date, epoch_us(scheduled_time) AS opened, epoch_us(delivered_time) AS closed
  FROM dated_orders
  WHERE rider_id <> 1 AND (status < 6 OR status = 8) AND delivered_time > scheduled_time
), swept AS (
  SELECT *,
         max(closed) OVER (PARTITION BY rider_id, date ORDER BY opened, order_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached,
         (SELECT count(*) FROM spans o
          WHERE o.rider_id = s.rider_id AND o.date = s.date AND o.opened <= s.opened AND s.opened < o.closed) AS open
  FROM spans s
)
SELECT rider_id, date, count(*) AS orders,
       sum(greatest(closed - greatest(opened, reached), 0)) / 1000000 AS busy_seconds,
       max(open)::INT AS peak_open, hours AS recorded_hours
FROM swept
LEFT JOIN standing_attendance USING (rider_id, date)
GROUP BY rider_id, date, hours

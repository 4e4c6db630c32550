-- The scored days of the reporting period under each set of coefficients.
SELECT d.* REPLACE (
  name AS scenario,
  (productivity * d.order_per_hour + punctuality * d.percent_delivery_sla + s.attendance_bonus)
    * (1 - d.tickets_count / 10) AS score)
FROM ({backfill_days}) d
JOIN ({rider_day_scores}) s USING (rider_id, date),
     (VALUES ('current', 20, 50), ('volume', 30, 40), ('punctual', 10, 60)) v (name, productivity, punctuality)

-- uses: round_measures
SELECT date, measure, max(abs(value)) AS largest, first(rider_id ORDER BY abs(value) DESC, rider_id) AS rider_id,
       count(*) FILTER (abs(value) >= 1000) AS unstorable
FROM (UNPIVOT round_measures ON order_per_hour, delivery_sla, percent_delivery_sla, score INTO NAME measure VALUE value)
GROUP BY date, measure

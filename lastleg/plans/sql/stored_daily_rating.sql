-- The daily ratings in the history's types.
-- uses: daily_rating
SELECT * REPLACE (
  round(total_hours)::INT AS total_hours,
  order_per_hour::DECIMAL(5, 2) AS order_per_hour,
  round(n_order_count)::INT AS n_order_count,
  delivery_sla::DECIMAL(5, 2) AS delivery_sla,
  percent_delivery_sla::DECIMAL(5, 2) AS percent_delivery_sla,
  score::DECIMAL(5, 2) AS score,
  weighted_score::DECIMAL(5, 2) AS weighted_score,
  rating::DECIMAL(5, 2) AS rating)
FROM daily_rating

-- The business date and the day before, rated and rounded to one decimal.
-- uses: unrounded_two_days
SELECT * REPLACE (
  round_even(total_hours * 10, 0) / 10 + 0.0 AS total_hours,
  round_even(order_per_hour * 10, 0) / 10 + 0.0 AS order_per_hour,
  round_even(n_order_count * 10, 0) / 10 + 0.0 AS n_order_count,
  round_even(delivery_sla * 10, 0) / 10 + 0.0 AS delivery_sla,
  round_even(percent_delivery_sla * 10, 0) / 10 + 0.0 AS percent_delivery_sla,
  round_even(score * 10, 0) / 10 + 0.0 AS score,
  round_even(weighted_score * 10, 0) / 10 + 0.0 AS weighted_score,
  round_even(rating * 10, 0) / 10 + 0.0 AS rating)
FROM unrounded_two_days

-- uses: resmoothed_states
SELECT rider_id, date, w AS weighted_score, c AS count,
       round_even(5 * ((least(exact_w, 180) + 35) / 215) * 10, 0) / 10 + 0.0 AS rating
FROM resmoothed_states
WHERE factor_tenths = 3

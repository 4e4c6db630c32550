SELECT rider_id, date, w AS weighted_score, 5 * ((CASE WHEN w > 180 THEN 180 ELSE w END + 35) / 215) AS rating
FROM (SELECT *, weighted_score::DOUBLE AS w FROM rating_history)

SELECT h.rider_id, h.date, p.weighted_score::DOUBLE AS previous_weighted_score, p.count AS previous_count,
       h.weighted_score::DOUBLE AS weighted_score, h.count
FROM rating_history h
LEFT JOIN rating_history p ON p.rider_id = h.rider_id AND p.date = h.date - 1

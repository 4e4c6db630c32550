SELECT h.rider_id, h.date, p.date AS last_date, (h.date - p.date - 1)::INT AS missing_days,
       p.count AS lost_count, p.weighted_score AS lost_weighted_score, h.rating - p.rating AS rating_change,
       (SELECT count(*) FROM (SELECT DISTINCT date FROM rating_history) r WHERE r.date > p.date AND r.date < h.date)
         < h.date - p.date - 1 AS missed_run
FROM rating_history h
ASOF JOIN rating_history p ON h.rider_id = p.rider_id AND h.date > p.date
WHERE h.date > p.date + 1

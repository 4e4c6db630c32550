-- Each rider's state after all stored daily scores.
-- uses: history_resmooth
SELECT *, (count(*) OVER rider)::INT AS days_seen,
       (SELECT count(*) - 1 FROM rating_history h
        WHERE h.rider_id = s.rider_id
          AND NOT EXISTS (FROM rating_history p WHERE p.rider_id = h.rider_id AND p.date = h.date - 1))::INT AS resets
FROM history_resmooth s
WINDOW rider AS (PARTITION BY rider_id)
QUALIFY date = max(date) OVER rider

-- Each rider's stored row with the greatest date.
SELECT * FROM rating_history QUALIFY date = max(date) OVER (PARTITION BY rider_id)

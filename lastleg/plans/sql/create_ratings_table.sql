SELECT date, count(*) AS riders FROM rating_history GROUP BY date

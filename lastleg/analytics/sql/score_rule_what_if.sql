-- uses: scenario_days as backfill_days, consecutive_runs
WITH ranked AS (
  SELECT scenario, rider_id, date, weighted_score, rating,
         rank() OVER (PARTITION BY scenario ORDER BY weighted_score DESC) AS fleet_rank
  FROM (FROM consecutive_runs QUALIFY date = max(date) OVER (PARTITION BY rider_id))
)
SELECT r.*, c.fleet_rank - r.fleet_rank AS rank_gain
FROM ranked r
JOIN ranked c ON c.rider_id = r.rider_id AND c.scenario = 'current'

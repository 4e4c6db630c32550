-- uses: consecutive_runs
SELECT * EXCLUDE (scenario) FROM consecutive_runs

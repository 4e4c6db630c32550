-- uses: history_after_daily_run
SELECT * FROM history_after_daily_run

-- A day's orders count if its attendance does, so only attendance needs the day's account.
-- uses: real_riders as active_riders, attendance_under_past_accounts as attendance_metrics, rating_backfill
SELECT * FROM rating_backfill

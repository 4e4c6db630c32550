-- The history that daily runs up to the business date leave in an empty table.
-- uses: days_to_business_date as backfill_days, rating_backfill
SELECT * FROM rating_backfill

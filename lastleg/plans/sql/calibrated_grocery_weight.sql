-- The weight of a grocery order after calibration.
-- uses: calibrate_bb_weight
SELECT applied_weight::DECIMAL(12, 2) AS b FROM calibrate_bb_weight

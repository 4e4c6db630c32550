-- uses: calibrate_bb_weight
SELECT bb_orders AS total_orders, bb_attendance AS total_attendance, bb_eff AS eff FROM calibrate_bb_weight

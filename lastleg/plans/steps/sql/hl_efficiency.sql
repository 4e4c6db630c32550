-- uses: calibrate_bb_weight
SELECT hl_orders AS total_orders, hl_attendance AS total_attendance, hl_eff AS eff FROM calibrate_bb_weight

-- uses: order_mix_days, attended_days
SELECT m.*, attendance_weight FROM order_mix_days m JOIN attended_days USING (rider_id, date)

-- uses: two_rated_days
SELECT rider_id, arg_max(COLUMNS(* EXCLUDE (rider_id)), date) FROM two_rated_days GROUP BY rider_id

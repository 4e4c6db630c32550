-- arg_max skips the rows whose value is null.
SELECT rider_id, arg_max(COLUMNS(* EXCLUDE (rider_id)), date) FROM rating_history GROUP BY rider_id

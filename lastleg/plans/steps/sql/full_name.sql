SELECT r.id AS rider_id, r.rider_id AS profile_id, first_name || ' ' || last_name AS rider_name
FROM riders r
LEFT JOIN rider_profiles p ON p.id = r.rider_id

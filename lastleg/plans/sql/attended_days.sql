-- The marked days of riders with a profile, and the part of a day each stands for.
-- uses: standing_attendance
SELECT a.rider_id, date, a.status AS attendance_status, role,
       CASE WHEN a.status IS DISTINCT FROM 0 THEN 0
            WHEN translate(role, 'fprt', 'FPRT') = 'FT' THEN 1
            WHEN translate(role, 'fprt', 'FPRT') = 'PRT' THEN 0.5
            ELSE 0 END::DOUBLE AS attendance_weight
FROM standing_attendance a
JOIN riders r ON r.id = a.rider_id
JOIN rider_profiles p ON p.id = r.rider_id

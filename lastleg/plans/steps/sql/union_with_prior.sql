-- uses: project_rating_columns, scan_prior_state
SELECT *, false AS is_stored FROM project_rating_columns WHERE date = DATE '2024-01-30'
UNION ALL
SELECT *, true FROM scan_prior_state

-- uses: outlets
SELECT * EXCLUDE (sla_limit) FROM outlets

-- uses: attended_days
SELECT * FROM attended_days

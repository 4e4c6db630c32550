-- uses: project_rating_columns
SELECT rider_id, date, score, count, weighted_score, rating FROM project_rating_columns

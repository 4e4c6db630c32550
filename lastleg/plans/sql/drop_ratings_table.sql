-- uses: create_ratings_table
SELECT *, false AS table_exists FROM create_ratings_table

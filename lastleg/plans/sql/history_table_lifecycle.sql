SELECT stage_no, stage, stage <> 'create_again' AS succeeded, stage <> 'drop' AS table_exists,
       loaded * (SELECT count(*) FROM rating_history) AS row_count,
       loaded * (SELECT count(DISTINCT date) FROM rating_history) AS date_count,
       CASE WHEN table_exists THEN 19 END AS column_count
FROM (VALUES (1, 'create', 0), (2, 'load', 1), (3, 'create_again', 1), (4, 'drop', NULL), (5, 'recreate', 0))
  stages (stage_no, stage, loaded)

WITH sizes AS (
  SELECT 'yellow_trips' AS table_name, (SELECT COUNT(*) FROM yellow_trips) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_trips)) AS distinct_rows
  UNION ALL
  SELECT 'green_trips', (SELECT COUNT(*) FROM green_trips), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM green_trips))
  UNION ALL
  SELECT 'hail_trips', (SELECT COUNT(*) FROM hail_trips), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM hail_trips))
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM sizes

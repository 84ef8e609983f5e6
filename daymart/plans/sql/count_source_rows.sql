SELECT 'yellow_trips' AS table_name, COUNT(*) AS row_count FROM yellow_trips
UNION ALL SELECT 'green_trips', COUNT(*) FROM green_trips
UNION ALL SELECT 'hail_trips', COUNT(*) FROM hail_trips
UNION ALL SELECT 'case_days', COUNT(*) FROM case_days

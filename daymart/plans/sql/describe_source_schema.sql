SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('yellow_trips', 'green_trips', 'hail_trips', 'case_days')

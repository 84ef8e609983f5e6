WITH t AS (
  SELECT 'yellow_trips' AS table_name, source_file, tpep_pickup_datetime AS pickup_text FROM yellow_trips
  UNION ALL
  SELECT 'green_trips', source_file, lpep_pickup_datetime FROM green_trips
  UNION ALL
  SELECT 'hail_trips', source_file, pickup_datetime FROM hail_trips
)
SELECT table_name, source_file, pickup_text,
       CASE WHEN pickup_text IS NULL THEN 'null' WHEN trim(pickup_text) = '' THEN 'blank' ELSE 'unparseable' END AS reason
FROM t
WHERE CASE WHEN regexp_full_match(trim(pickup_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(pickup_text), 12, 2) < '24'
              THEN TRY_CAST(trim(pickup_text) AS TIMESTAMP) END IS NULL

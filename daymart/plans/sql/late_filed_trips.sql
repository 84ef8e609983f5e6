WITH t AS (
  SELECT 'yellow_trips' AS table_name, source_file, CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(tpep_pickup_datetime), 12, 2) < '24'
              THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS ts FROM yellow_trips
  UNION ALL
  SELECT 'green_trips', source_file, CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(lpep_pickup_datetime), 12, 2) < '24'
              THEN TRY_CAST(trim(lpep_pickup_datetime) AS TIMESTAMP) END FROM green_trips
  UNION ALL
  SELECT 'hail_trips', source_file, CASE WHEN regexp_full_match(trim(pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(pickup_datetime), 12, 2) < '24'
              THEN TRY_CAST(trim(pickup_datetime) AS TIMESTAMP) END FROM hail_trips
)
SELECT table_name, source_file, strftime(ts, '%Y-%m') AS pickup_month, COUNT(*) AS rows
FROM t
WHERE ts IS NOT NULL AND strftime(ts, '%Y-%m') <> regexp_extract(source_file, '(\d{4}-\d{2})\.csv$', 1)
GROUP BY 1, 2, 3

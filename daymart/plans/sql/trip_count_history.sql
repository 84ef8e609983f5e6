WITH trip_rows AS (
  SELECT 'Yellow taxi' AS economic_item, tpep_pickup_datetime AS pickup_text, source_file FROM yellow_trips
  UNION ALL
  SELECT 'Green taxi', lpep_pickup_datetime, source_file FROM green_trips
  UNION ALL
  SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber taxi' WHEN 'HV0005' THEN 'Lyft taxi' END, pickup_datetime, source_file FROM hail_trips WHERE hvfhs_license_num IN ('HV0003', 'HV0005')
),
trips AS (
  SELECT economic_item, regexp_extract(source_file, '(\d{4}-\d{2})\.csv$', 1) AS month,
         CAST(CASE WHEN regexp_full_match(trim(pickup_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
            AND substr(trim(pickup_text), 12, 2) < '24'
       THEN TRY_CAST(trim(pickup_text) AS TIMESTAMP) END AS DATE) AS day
  FROM trip_rows
),
delivered AS (
  SELECT economic_item, day, month, COUNT(*) AS trips FROM trips
  WHERE day > DATE '2020-02-29' AND day < DATE '2020-06-30' AND month <> '' GROUP BY ALL
)
SELECT economic_item, day, CAST(SUM(trips) OVER upto AS BIGINT) AS trips, month AS valid_from, lead(month) OVER upto AS valid_to
FROM delivered
WINDOW upto AS (PARTITION BY economic_item, day ORDER BY month)

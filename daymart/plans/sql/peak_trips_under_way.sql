WITH trip_rows AS (
  SELECT 'Yellow taxi' AS economic_item, tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text,
         trip_distance FROM yellow_trips
  UNION ALL
  SELECT 'Green taxi', lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance FROM green_trips
  UNION ALL
  SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber taxi' WHEN 'HV0005' THEN 'Lyft taxi' END, pickup_datetime, dropoff_datetime, NULL
  FROM hail_trips WHERE hvfhs_license_num IN ('HV0003', 'HV0005')
),
trips AS (
  SELECT economic_item, trip_distance,
       CASE WHEN regexp_full_match(trim(pickup_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
            AND substr(trim(pickup_text), 12, 2) < '24'
       THEN TRY_CAST(trim(pickup_text) AS TIMESTAMP) END AS pickup,
       CASE WHEN regexp_full_match(trim(dropoff_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
            AND substr(trim(dropoff_text), 12, 2) < '24'
       THEN TRY_CAST(trim(dropoff_text) AS TIMESTAMP) END AS dropoff
  FROM trip_rows
),
whole AS (
  SELECT economic_item, pickup, dropoff FROM trips
  WHERE dropoff > pickup AND epoch_us(dropoff) - epoch_us(pickup) < 86400000000
),
changes AS (
  SELECT economic_item, CAST(pickup AS DATE) AS day, pickup AS moment, 1 AS change FROM whole
  UNION ALL
  SELECT economic_item, CAST(dropoff AS DATE), date_trunc('day', dropoff), 1 FROM whole
  WHERE CAST(dropoff AS DATE) > CAST(pickup AS DATE)
  UNION ALL
  SELECT economic_item, CAST(dropoff AS DATE), dropoff, -1 FROM whole
),
moments AS (
  SELECT economic_item, day, moment, SUM(change) AS change FROM changes
  WHERE day > DATE '2020-02-29' AND day < DATE '2020-06-30' GROUP BY ALL
),
running AS (
  SELECT economic_item, day, moment, SUM(change) OVER (PARTITION BY economic_item, day ORDER BY moment) AS trips FROM moments
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY economic_item, day ORDER BY trips DESC, moment) AS place FROM running
)
SELECT economic_item, day, CAST(trips AS BIGINT) AS peak_trips, CAST(moment AS TIMESTAMP) AS peak_at
FROM ranked WHERE place = 1 AND trips > 0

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
timed AS (
  SELECT economic_item, CAST(pickup AS DATE) AS day, epoch_us(dropoff) - epoch_us(pickup) AS took,
         CASE WHEN regexp_full_match(trim(trip_distance), '\d+(\.\d+)?') THEN CAST(trim(trip_distance) AS DOUBLE) END AS miles
  FROM trips
  WHERE dropoff > pickup AND pickup >= TIMESTAMP '2020-03-01' AND pickup < TIMESTAMP '2020-06-30'
)
SELECT economic_item, day, COUNT(*) AS timed_trips, median(took / 60e6) AS median_minutes,
       median(CASE WHEN miles > 0 THEN miles / (took / 3600e6) END) AS median_mph
FROM timed GROUP BY economic_item, day

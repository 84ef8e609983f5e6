WITH trip_rows AS (
  SELECT 'Yellow taxi' AS economic_item, NULL AS licence, tpep_pickup_datetime AS pickup_text,
         tpep_dropoff_datetime AS dropoff_text, pu_location_id, do_location_id, source_file FROM yellow_trips
  UNION ALL
  SELECT 'Green taxi', NULL, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location_id, do_location_id, source_file
  FROM green_trips
  UNION ALL
  SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber taxi' WHEN 'HV0005' THEN 'Lyft taxi' END, hvfhs_license_num, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, source_file
  FROM hail_trips
),
trips AS (
  SELECT *,
       CASE WHEN regexp_full_match(trim(pickup_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
            AND substr(trim(pickup_text), 12, 2) < '24'
       THEN TRY_CAST(trim(pickup_text) AS TIMESTAMP) END AS pickup_at,
       CASE WHEN regexp_full_match(trim(dropoff_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
            AND substr(trim(dropoff_text), 12, 2) < '24'
       THEN TRY_CAST(trim(dropoff_text) AS TIMESTAMP) END AS dropoff_at
  FROM trip_rows
)
SELECT economic_item, licence, CAST(pickup_at AS DATE) AS pickup_day, pickup_at, dropoff_at,
       CASE WHEN regexp_full_match(trim(pu_location_id), '\d+') THEN TRY_CAST(trim(pu_location_id) AS INTEGER) END AS pickup_zone,
       CASE WHEN regexp_full_match(trim(do_location_id), '\d+') THEN TRY_CAST(trim(do_location_id) AS INTEGER) END AS dropoff_zone, source_file
FROM trips WHERE pickup_at IS NOT NULL

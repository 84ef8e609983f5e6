WITH field_values AS (
  SELECT 'yellow_trips' AS table_name, source_file, unnest(['vendor_id', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'ratecode_id', 'store_and_fwd_flag', 'pu_location_id', 'do_location_id', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge']) AS column_name,
         unnest([CAST(vendor_id AS VARCHAR), CAST(tpep_pickup_datetime AS VARCHAR), CAST(tpep_dropoff_datetime AS VARCHAR), CAST(passenger_count AS VARCHAR), CAST(trip_distance AS VARCHAR), CAST(ratecode_id AS VARCHAR), CAST(store_and_fwd_flag AS VARCHAR), CAST(pu_location_id AS VARCHAR), CAST(do_location_id AS VARCHAR), CAST(payment_type AS VARCHAR), CAST(fare_amount AS VARCHAR), CAST(extra AS VARCHAR), CAST(mta_tax AS VARCHAR), CAST(tip_amount AS VARCHAR), CAST(tolls_amount AS VARCHAR), CAST(improvement_surcharge AS VARCHAR), CAST(total_amount AS VARCHAR), CAST(congestion_surcharge AS VARCHAR)]) AS value
  FROM yellow_trips
  UNION ALL
  SELECT 'green_trips' AS table_name, source_file, unnest(['vendor_id', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag', 'ratecode_id', 'pu_location_id', 'do_location_id', 'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee', 'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type', 'congestion_surcharge']) AS column_name,
         unnest([CAST(vendor_id AS VARCHAR), CAST(lpep_pickup_datetime AS VARCHAR), CAST(lpep_dropoff_datetime AS VARCHAR), CAST(store_and_fwd_flag AS VARCHAR), CAST(ratecode_id AS VARCHAR), CAST(pu_location_id AS VARCHAR), CAST(do_location_id AS VARCHAR), CAST(passenger_count AS VARCHAR), CAST(trip_distance AS VARCHAR), CAST(fare_amount AS VARCHAR), CAST(extra AS VARCHAR), CAST(mta_tax AS VARCHAR), CAST(tip_amount AS VARCHAR), CAST(tolls_amount AS VARCHAR), CAST(ehail_fee AS VARCHAR), CAST(improvement_surcharge AS VARCHAR), CAST(total_amount AS VARCHAR), CAST(payment_type AS VARCHAR), CAST(trip_type AS VARCHAR), CAST(congestion_surcharge AS VARCHAR)]) AS value
  FROM green_trips
  UNION ALL
  SELECT 'hail_trips' AS table_name, source_file, unnest(['hvfhs_license_num', 'dispatching_base_num', 'pickup_datetime', 'dropoff_datetime', 'pu_location_id', 'do_location_id', 'sr_flag']) AS column_name,
         unnest([CAST(hvfhs_license_num AS VARCHAR), CAST(dispatching_base_num AS VARCHAR), CAST(pickup_datetime AS VARCHAR), CAST(dropoff_datetime AS VARCHAR), CAST(pu_location_id AS VARCHAR), CAST(do_location_id AS VARCHAR), CAST(sr_flag AS VARCHAR)]) AS value
  FROM hail_trips
),
known AS (
  SELECT table_name, source_file, column_name, CASE WHEN trim(value) <> '' THEN value END AS value FROM field_values
)
SELECT table_name, source_file, column_name, COUNT(*) AS rows, COUNT(*) - COUNT(value) AS missing,
       COUNT(DISTINCT value) AS distinct_values, MIN(value) AS lowest, MAX(value) AS highest
FROM known GROUP BY table_name, source_file, column_name

WITH rows AS (
  SELECT 'Yellow taxi' AS economic_item, pu_location_id, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL
  SELECT 'Green taxi', pu_location_id, lpep_pickup_datetime FROM green_trips
  UNION ALL
  SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber taxi' ELSE 'Lyft taxi' END, pu_location_id, pickup_datetime
  FROM hail_trips WHERE hvfhs_license_num IN ('HV0003', 'HV0005')
),
days AS (
  SELECT economic_item, pu_location_id, CAST(CASE WHEN regexp_full_match(trim(pickup), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(pickup), 12, 2) < '24'
              THEN TRY_CAST(trim(pickup) AS TIMESTAMP) END AS DATE) AS day FROM rows
)
SELECT economic_item, pu_location_id, day, COUNT(*) AS trips
FROM days
WHERE day > DATE '2020-02-29' AND day < DATE '2020-06-30'
GROUP BY 1, 2, 3

WITH t AS (
  SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber taxi' ELSE 'Lyft taxi' END AS economic_item,
         CAST(CASE WHEN regexp_full_match(trim(pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(pickup_datetime), 12, 2) < '24'
              THEN TRY_CAST(trim(pickup_datetime) AS TIMESTAMP) END AS DATE) AS day,
         COALESCE(trim(sr_flag) = '1', false) AS shared
  FROM hail_trips WHERE hvfhs_license_num IN ('HV0003', 'HV0005')
)
SELECT economic_item, day, COUNT(*) AS trips, COUNT(*) FILTER (WHERE shared) AS shared_trips,
       COUNT(*) FILTER (WHERE shared) / COUNT(*) AS shared_share
FROM t
WHERE day > DATE '2020-02-29' AND day < DATE '2020-06-30'
GROUP BY 1, 2

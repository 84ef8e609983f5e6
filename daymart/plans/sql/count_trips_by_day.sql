SELECT CAST(CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(tpep_pickup_datetime), 12, 2) < '24'
              THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS DATE) AS pickup_day, COUNT(*) AS trips
FROM yellow_trips
GROUP BY 1

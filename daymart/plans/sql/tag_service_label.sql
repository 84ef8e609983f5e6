SELECT day, COUNT(*) AS trips, 'Yellow taxi' AS economic_item
FROM (SELECT CAST(CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(tpep_pickup_datetime), 12, 2) < '24'
              THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS DATE) AS day FROM yellow_trips)
WHERE day IS NOT NULL
GROUP BY day

SELECT * FROM green_trips WHERE CASE WHEN regexp_full_match(trim(lpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(lpep_pickup_datetime), 12, 2) < '24'
              THEN TRY_CAST(trim(lpep_pickup_datetime) AS TIMESTAMP) END IS NULL

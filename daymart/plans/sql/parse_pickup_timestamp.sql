SELECT pickup_datetime AS pickup_text, CASE WHEN regexp_full_match(trim(pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(pickup_datetime), 12, 2) < '24'
              THEN TRY_CAST(trim(pickup_datetime) AS TIMESTAMP) END AS pickup_ts FROM hail_trips

WITH case_rows AS (
  SELECT date_of_interest,
         CASE WHEN regexp_full_match(trim(date_of_interest), '\d{1,2}/\d{1,2}/\d{4}')
              THEN CAST(try_strptime(trim(date_of_interest), '%m/%d/%Y') AS DATE) END AS day,
         TRY_CAST(regexp_extract(case_count, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS case_count,
         TRY_CAST(regexp_extract(hospitalized_count, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS hospitalized_count,
         TRY_CAST(regexp_extract(death_count, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS death_count
  FROM case_days
),
case_series AS (
  SELECT * FROM case_rows WHERE day > DATE '2020-02-29' AND day < DATE '2020-06-30'
),
trips AS (
  SELECT day, COUNT(*) AS trips
  FROM (SELECT CAST(CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(tpep_pickup_datetime), 12, 2) < '24'
              THEN TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) END AS DATE) AS day FROM yellow_trips)
  WHERE day IS NOT NULL
  GROUP BY day
)
SELECT t.day, t.trips, c.case_count FROM trips t JOIN case_rows c ON t.day = c.day

WITH trip_rows AS (
  SELECT 'Yellow taxi' AS economic_item, tpep_pickup_datetime AS pickup_text, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'Green taxi', lpep_pickup_datetime, total_amount FROM green_trips
),
trips AS (
  SELECT economic_item, CAST(CASE WHEN regexp_full_match(trim(pickup_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
            AND substr(trim(pickup_text), 12, 2) < '24'
       THEN TRY_CAST(trim(pickup_text) AS TIMESTAMP) END AS DATE) AS day,
         CASE WHEN regexp_full_match(trim(total_amount), '[+-]?\d{1,9}(\.\d{1,2})?')
              THEN CAST(trim(total_amount) AS DECIMAL(11, 2)) END AS amount
  FROM trip_rows
),
series AS (
  SELECT economic_item, day, COUNT(*) AS trips, CAST(SUM(amount) AS DECIMAL(20, 2)) AS revenue,
         COUNT(*) - COUNT(amount) AS unpriced_trips
  FROM trips WHERE day > DATE '2020-02-29' AND day < DATE '2020-06-30' GROUP BY ALL
),
case_rows AS (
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
)
SELECT s.economic_item AS name_economic_item, s.day AS day_of_interest, 'COVID-19' AS name_event,
       s.trips AS count_economic_item, CAST(c.case_count AS BIGINT) AS count_event, s.revenue, s.unpriced_trips
FROM series s JOIN case_series c ON s.day = c.day

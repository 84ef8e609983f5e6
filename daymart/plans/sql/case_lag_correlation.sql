WITH trip_rows AS (
  SELECT 'Yellow taxi' AS economic_item, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL
  SELECT 'Green taxi', lpep_pickup_datetime FROM green_trips
  UNION ALL
  SELECT CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber taxi' WHEN 'HV0005' THEN 'Lyft taxi' END, pickup_datetime
  FROM hail_trips WHERE hvfhs_license_num IN ('HV0003', 'HV0005')
),
trip_days AS (
  SELECT economic_item, CAST(CASE WHEN regexp_full_match(trim(pickup), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(trim(pickup), 12, 2) < '24'
              THEN TRY_CAST(trim(pickup) AS TIMESTAMP) END AS DATE) AS day
  FROM trip_rows
),
series AS (
  SELECT economic_item, day, COUNT(*) AS trips
  FROM trip_days
  WHERE day > DATE '2020-02-29' AND day < DATE '2020-06-30'
  GROUP BY economic_item, day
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
),
lags AS (
  SELECT CAST(range AS INTEGER) AS lag_days FROM range(0, 15)
),
pairs AS (
  SELECT s.economic_item, l.lag_days, s.trips, c.case_count AS cases
  FROM series s
  JOIN lags l ON TRUE
  JOIN case_rows c ON c.day IS NOT NULL AND s.day = c.day + l.lag_days
),
moments AS (
  SELECT economic_item, lag_days,
         COUNT(*) FILTER (WHERE trips IS NOT NULL AND cases IS NOT NULL) AS days,
         SUM(CAST(trips AS HUGEINT)) FILTER (WHERE cases IS NOT NULL) AS sx,
         SUM(CAST(cases AS HUGEINT)) FILTER (WHERE trips IS NOT NULL) AS sy,
         SUM(CAST(trips AS HUGEINT) * trips) FILTER (WHERE cases IS NOT NULL) AS sxx,
         SUM(CAST(cases AS HUGEINT) * cases) FILTER (WHERE trips IS NOT NULL) AS syy,
         SUM(CAST(trips AS HUGEINT) * cases) AS sxy
  FROM pairs
  GROUP BY 1, 2
),
spreads AS (
  SELECT economic_item, lag_days, days,
         days * sxy - sx * sy AS covariance,
         days * sxx - sx * sx AS spread_x,
         days * syy - sy * sy AS spread_y
  FROM moments
)
SELECT economic_item, lag_days, days,
       CASE WHEN days >= 2 AND spread_x > 0 AND spread_y > 0
            THEN CAST(covariance AS DOUBLE) / sqrt(CAST(spread_x AS DOUBLE) * CAST(spread_y AS DOUBLE)) END AS correlation
FROM spreads

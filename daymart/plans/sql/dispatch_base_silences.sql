WITH trips AS (
  SELECT translate(trim(dispatching_base_num), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base,
         CAST(CASE WHEN regexp_full_match(trim(pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
            AND substr(trim(pickup_datetime), 12, 2) < '24'
       THEN TRY_CAST(trim(pickup_datetime) AS TIMESTAMP) END AS DATE) AS day
  FROM hail_trips
),
bases AS (
  SELECT base, COUNT(*) AS trips, COUNT(DISTINCT day) AS days_worked, MIN(day) AS first_day, MAX(day) AS last_day
  FROM trips WHERE base <> '' AND day BETWEEN DATE '2020-02-01' AND DATE '2020-06-30' GROUP BY base
),
calendar AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2020-02-01', DATE '2020-07-01', INTERVAL 1 DAY) AS r(d)
),
silent AS (
  SELECT b.base, c.day FROM bases b, calendar c
  WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.base = b.base AND t.day = c.day)
),
numbered AS (
  SELECT base, day, datediff('day', DATE '2020-01-01', day) - row_number() OVER (PARTITION BY base ORDER BY day) AS run FROM silent
),
runs AS (
  SELECT base, MIN(day) AS silent_from, COUNT(*) AS days FROM numbered GROUP BY base, run
),
longest AS (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY days DESC, silent_from) AS place FROM runs
)
SELECT b.*, COALESCE(l.days, 0) AS longest_silence, l.silent_from
FROM bases b LEFT JOIN longest l ON l.base = b.base AND l.place = 1

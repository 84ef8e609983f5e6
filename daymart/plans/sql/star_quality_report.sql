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
fact AS (
  SELECT s.economic_item AS name_economic_item, s.day AS day_of_interest, 'COVID-19' AS name_event,
         s.trips AS count_economic_item, CAST(c.case_count AS BIGINT) AS count_event
  FROM series s JOIN case_series c ON s.day = c.day
),
economic_item AS (
  SELECT * FROM (VALUES ('Yellow taxi', CAST(NULL AS VARCHAR)), ('Green taxi', NULL), ('Uber taxi', NULL), ('Lyft taxi', NULL)) t(name, description)
),
day_of_interest AS (
  SELECT DISTINCT day, CAST(NULL AS VARCHAR) AS comment FROM case_series WHERE day IS NOT NULL
),
event AS (
  SELECT 'COVID-19' AS name, CAST(NULL AS VARCHAR) AS description
),
labels AS (
  SELECT * FROM (VALUES ('Yellow taxi'), ('Green taxi'), ('Uber taxi'), ('Lyft taxi'), ('COVID-19')) t(series)
),
series_long AS (
  SELECT economic_item AS label, day FROM series
  UNION ALL
  SELECT 'COVID-19', day FROM case_series
),
sizes AS (
  SELECT l.series, COALESCE(COUNT(s.label), 0) AS days
  FROM labels l LEFT JOIN series_long s ON s.label = l.series
  GROUP BY l.series
),
findings AS (
  SELECT 'equal_sizes' AS "check", (SELECT MAX(days) - MIN(days) FROM sizes) AS findings
  UNION ALL SELECT 'not_empty', (SELECT COUNT(*) FROM sizes WHERE days = 0)
  UNION ALL SELECT 'primary_key',
    (SELECT COUNT(*) FROM (SELECT 1 FROM fact GROUP BY name_economic_item, day_of_interest, name_event HAVING COUNT(*) > 1))
    + (SELECT COUNT(*) FROM (SELECT 1 FROM economic_item GROUP BY name HAVING COUNT(*) > 1))
    + (SELECT COUNT(*) FROM (SELECT 1 FROM day_of_interest GROUP BY day HAVING COUNT(*) > 1))
    + (SELECT COUNT(*) FROM (SELECT 1 FROM event GROUP BY name HAVING COUNT(*) > 1))
  UNION ALL SELECT 'not_null',
    (SELECT COUNT(*) FILTER (WHERE name_economic_item IS NULL) + COUNT(*) FILTER (WHERE day_of_interest IS NULL)
          + COUNT(*) FILTER (WHERE name_event IS NULL) + COUNT(*) FILTER (WHERE count_economic_item IS NULL)
          + COUNT(*) FILTER (WHERE count_event IS NULL) FROM fact)
  UNION ALL SELECT 'foreign_key',
    (SELECT COUNT(*) FILTER (WHERE name_economic_item NOT IN (SELECT name FROM economic_item))
          + COUNT(*) FILTER (WHERE day_of_interest NOT IN (SELECT day FROM day_of_interest))
          + COUNT(*) FILTER (WHERE name_event NOT IN (SELECT name FROM event)) FROM fact)
  UNION ALL SELECT 'column_types',
    (SELECT COUNT(*) FILTER (WHERE length(name_economic_item) > 100) + COUNT(*) FILTER (WHERE length(name_event) > 100) FROM fact)
    + (SELECT COUNT(*) FILTER (WHERE length(name) > 100) FROM economic_item)
    + (SELECT COUNT(*) FILTER (WHERE length(name) > 100) FROM event)
)
SELECT "check", CAST(findings AS BIGINT) AS findings, findings = 0 AS passed FROM findings

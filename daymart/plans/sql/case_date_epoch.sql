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
)
SELECT date_of_interest, epoch(CAST(day AS TIMESTAMP))::BIGINT AS epoch_seconds,
       strftime(CAST(day AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS epoch_text
FROM case_rows

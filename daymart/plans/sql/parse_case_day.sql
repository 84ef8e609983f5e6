SELECT date_of_interest, CASE WHEN regexp_full_match(trim(date_of_interest), '\d{1,2}/\d{1,2}/\d{4}')
              THEN CAST(try_strptime(trim(date_of_interest), '%m/%d/%Y') AS DATE) END AS day FROM case_days

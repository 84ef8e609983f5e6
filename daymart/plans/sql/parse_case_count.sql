SELECT date_of_interest, case_count AS case_text, TRY_CAST(regexp_extract(case_count, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS case_count FROM case_days

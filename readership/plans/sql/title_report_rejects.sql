SELECT *, 'no_month_key' AS reason FROM title_report
WHERE date_month IS NULL OR NOT regexp_full_match(substr(trim(replace(date_month, '-', '')), 1, 6), '[0-9]{6}')

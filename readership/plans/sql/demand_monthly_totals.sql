WITH typed AS (
  SELECT
    CASE WHEN regexp_full_match(date_month, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])') THEN least(CAST(make_date(CAST(substr(date_month, 1, 4) AS INTEGER), CAST(substr(date_month, 6, 2) AS INTEGER), 1) + (CAST(substr(date_month, 9, 2) AS INTEGER) - 1) AS DATE), last_day(make_date(CAST(substr(date_month, 1, 4) AS INTEGER), CAST(substr(date_month, 6, 2) AS INTEGER), 1))) END AS date,
    CASE WHEN regexp_full_match(substr(trim(replace(date_month, '-', '')), 1, 6), '[0-9]{6}') THEN CAST(substr(trim(replace(date_month, '-', '')), 1, 6) AS INTEGER) END AS date_month,
    coalesce(CASE WHEN regexp_full_match(trim(account_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(account_id) AS INTEGER) END, 0) AS account_id,
    coalesce(CASE WHEN regexp_full_match(trim(report_platform_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(report_platform_id) AS INTEGER) END, 0) AS report_platform_id,
    issn, isbn,
    coalesce(CASE WHEN regexp_full_match(trim(yop), '[+-]?[0-9]+') THEN TRY_CAST(trim(yop) AS INTEGER) END, 9999) AS yop,
    section_type, data_type, access_type, access_method,
    coalesce(CASE WHEN regexp_full_match(trim(limit_exceeded), '[+-]?[0-9]+') THEN TRY_CAST(trim(limit_exceeded) AS INTEGER) END, 0) AS limit_exceeded,
    coalesce(CASE WHEN regexp_full_match(trim(no_license), '[+-]?[0-9]+') THEN TRY_CAST(trim(no_license) AS INTEGER) END, 0) AS no_license,
    coalesce(CASE WHEN regexp_full_match(trim(total_item_investigations), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_item_investigations) AS INTEGER) END, 0) AS total_item_investigations,
    coalesce(CASE WHEN regexp_full_match(trim(unique_item_investigations), '[+-]?[0-9]+') THEN TRY_CAST(trim(unique_item_investigations) AS INTEGER) END, 0) AS unique_item_investigations,
    coalesce(CASE WHEN regexp_full_match(trim(unique_title_investigations), '[+-]?[0-9]+') THEN TRY_CAST(trim(unique_title_investigations) AS INTEGER) END, 0) AS unique_title_investigations,
    coalesce(CASE WHEN regexp_full_match(trim(total_item_requests), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_item_requests) AS INTEGER) END, 0) AS total_item_requests,
    coalesce(CASE WHEN regexp_full_match(trim(unique_item_requests), '[+-]?[0-9]+') THEN TRY_CAST(trim(unique_item_requests) AS INTEGER) END, 0) AS unique_item_requests,
    coalesce(CASE WHEN regexp_full_match(trim(unique_title_requests), '[+-]?[0-9]+') THEN TRY_CAST(trim(unique_title_requests) AS INTEGER) END, 0) AS unique_title_requests
  FROM title_report
),
kept AS (
  SELECT * FROM typed
  WHERE date_month IS NOT NULL
    AND upper(data_type) = 'JOURNAL'
    AND upper(access_method) = 'REGULAR'
    AND report_platform_id <> 10
    AND date_month > 201900
),
monthly AS (
  SELECT account_id, issn, date_month,
         CAST(sum(CAST(total_item_requests AS BIGINT)) AS BIGINT) AS total_fta,
         CAST(sum(CAST(limit_exceeded AS BIGINT) + no_license) AS BIGINT) AS total_ta
  FROM kept
  GROUP BY account_id, issn, date_month
)
SELECT * FROM monthly

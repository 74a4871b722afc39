WITH acc AS (
  SELECT DISTINCT TRY_CAST(trim(account_id) AS BIGINT) AS account_id,
                  TRY_CAST(trim(sis_hq) AS BIGINT) AS sis_hq
  FROM accounts
  WHERE regexp_full_match(trim(account_id), '[+-]?[0-9]+')
    AND regexp_full_match(trim(sis_hq), '[+-]?[0-9]+')
    AND TRY_CAST(trim(account_id) AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(sis_hq) AS BIGINT) IS NOT NULL
)
SELECT acc.sis_hq, r.content, count(DISTINCT r.reading_countries) AS total
FROM country_reads r JOIN acc ON r.account_id = acc.account_id
WHERE r.content IN ('all', 'all_notoa', 'fc', 'fc_notoa')
  AND acc.sis_hq = -866
GROUP BY acc.sis_hq, r.content

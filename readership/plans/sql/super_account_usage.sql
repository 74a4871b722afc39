WITH facts AS (
  SELECT * FROM usage_facts
  WHERE date_month BETWEEN 201901 AND 202312
    AND entitlement_reason IN ('Author', 'AuthorShare', 'Condition', 'OpenArchive', 'Package', 'Purchased', 'SampleCopy', 'Subscription', 'Unsubscribed', 'Promotion', 'OpenAccess', 'SponsoredAccess', 'Manuscript')
    AND report_platform_id = 1
),
pairs AS (
  SELECT DISTINCT TRY_CAST(ACCOUNT_ID AS BIGINT) AS account_id, TRY_CAST(SUPER_ACCOUNT_ID AS BIGINT) AS super_account_id
  FROM account_platforms
  WHERE TRY_CAST(ACCOUNT_ID AS BIGINT) IS NOT NULL AND TRY_CAST(SUPER_ACCOUNT_ID AS BIGINT) IS NOT NULL
)
SELECT p.super_account_id, f.date_month, count(DISTINCT f.account_id) AS accounts,
       CAST(sum(f.fta_count) AS BIGINT) AS fta_count
FROM facts f JOIN pairs p ON f.account_id = p.account_id
GROUP BY p.super_account_id, f.date_month

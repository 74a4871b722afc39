WITH facts AS (
  SELECT * FROM usage_facts
  WHERE date_month BETWEEN 201901 AND 202312
    AND entitlement_reason IN ('Author', 'AuthorShare', 'Condition', 'OpenArchive', 'Package', 'Purchased', 'SampleCopy', 'Subscription', 'Unsubscribed', 'Promotion', 'OpenAccess', 'SponsoredAccess', 'Manuscript')
    AND report_platform_id = 1
),
monthly AS (
  SELECT account_id, date_month, CAST(sum(fta_count) AS BIGINT) AS fta_count,
         date_month // 100 * 12 + date_month % 100 AS ordinal
  FROM facts GROUP BY account_id, date_month
)
SELECT m.account_id, m.date_month, m.fta_count, p.fta_count AS previous_fta, m.fta_count - p.fta_count AS change
FROM monthly m LEFT JOIN monthly p ON p.account_id = m.account_id AND p.ordinal = m.ordinal - 1

WITH facts AS (
  SELECT * FROM usage_facts
  WHERE date_month BETWEEN 201901 AND 202312
    AND entitlement_reason IN ('Author', 'AuthorShare', 'Condition', 'OpenArchive', 'Package', 'Purchased', 'SampleCopy', 'Subscription', 'Unsubscribed', 'Promotion', 'OpenAccess', 'SponsoredAccess', 'Manuscript')
    AND report_platform_id = 1
)
SELECT date_month, account_id, publisher_item_id, CAST(sum(fta_count) AS BIGINT) AS fta_count
FROM facts GROUP BY date_month, account_id, publisher_item_id

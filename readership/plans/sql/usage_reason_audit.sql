SELECT date_month, entitlement_reason, count(*) AS rows,
       CAST(sum(fta_count) AS BIGINT) AS fta_count,
       count(*) FILTER (WHERE report_platform_id = 1) AS platform1_rows,
       coalesce(entitlement_reason IN ('Author', 'AuthorShare', 'Condition', 'OpenArchive', 'Package', 'Purchased', 'SampleCopy', 'Subscription', 'Unsubscribed', 'Promotion', 'OpenAccess', 'SponsoredAccess', 'Manuscript'), false) AS allowed
FROM usage_facts GROUP BY date_month, entitlement_reason

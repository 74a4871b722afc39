WITH downloads AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '[+-]?[0-9]+([.][0-9]*)?') THEN CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(timestamp, '^[+-]?[0-9]+') AS BIGINT) / 86400) AS INTEGER)) AS DATE) END AS date_month
  FROM usage_events
  WHERE pii IS NOT NULL
    AND return_code IS NOT NULL AND return_code NOT IN ('301', '404')
    AND key_event IN ('ArticleURLrequestPage', 'ArticleURL', 'MiamiImageURLrequestPage', 'ArticleURLchapterView', 'MiamiImageURLchapterView', 'MiamiImageURL', 'ArticleURLrequestExcerpt', 'MiamiImageURLrequestPDF', 'MiamiImageURLdownloadPDF')
    AND article_format IN ('pdf', 'html')
    AND object IN ('ArticleURL', 'MiamiImageURL')
    AND activity IN ('requestPage', 'requestExcerpt', 'chapterView', 'requestPDF', 'downloadPDF')
)
SELECT primary_account_id, date_month, count(*) AS downloads,
       count(DISTINCT CASE WHEN pii <> '' THEN pii END) AS items
FROM downloads GROUP BY primary_account_id, date_month

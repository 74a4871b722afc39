SELECT rule, count(*) AS rows FROM (
  SELECT CASE
    WHEN pii IS NULL THEN 'pii'
    WHEN return_code IS NULL OR return_code IN ('301', '404') THEN 'return_code'
    WHEN key_event IS NULL OR key_event NOT IN ('ArticleURLrequestPage', 'ArticleURL', 'MiamiImageURLrequestPage', 'ArticleURLchapterView', 'MiamiImageURLchapterView', 'MiamiImageURL', 'ArticleURLrequestExcerpt', 'MiamiImageURLrequestPDF', 'MiamiImageURLdownloadPDF') THEN 'key_event'
    WHEN article_format IS NULL OR article_format NOT IN ('pdf', 'html') THEN 'article_format'
    WHEN object IS NULL OR object NOT IN ('ArticleURL', 'MiamiImageURL') THEN 'object'
    WHEN activity IS NULL OR activity NOT IN ('requestPage', 'requestExcerpt', 'chapterView', 'requestPDF', 'downloadPDF') THEN 'activity'
    ELSE 'kept' END AS rule
  FROM usage_events)
GROUP BY rule

WITH demand AS (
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
),
cited AS (
  WITH curated AS (
    SELECT Eid AS eid,
           coalesce(PII, '') AS pii,
           pub_year,
           CASE WHEN openaccess IS NULL THEN '' WHEN openaccess = 'None' THEN '0'
                WHEN openaccess = 'Full' THEN '1' WHEN openaccess = 'Repository' THEN '2' END AS is_openaccess,
           CAST(source.srcid AS VARCHAR) AS source_id,
           source.publishername AS publisher,
           source.type AS source_type,
           coalesce(list_transform(Af, lambda a: CAST(a.afid AS VARCHAR)), CAST([] AS VARCHAR[])) AS affiliation_ids,
           CASE WHEN Af IS NOT NULL THEN
             list_transform(
               list_filter(
                 list_transform(Af, lambda a, i: {'c': a.affiliation_country, 'i': i}),
                 lambda e: list_position(list_transform(Af, lambda b: coalesce('v' || b.affiliation_country, 'n')),
                                    coalesce('v' || e.c, 'n')) = e.i),
               lambda e: e.c)
           END AS affiliation_countries,
           coalesce(list_transform(citations, lambda c: {'eid': c}), CAST([] AS STRUCT(eid BIGINT)[])) AS "references"
    FROM publications
  ),
  entitled AS (
    SELECT customer_id FROM accounts
    WHERE list_contains(string_split(upper(products), ','), 'CITEDB')
    UNION ALL
    SELECT customer_id FROM super_accounts
    WHERE list_contains(string_split(upper(replace(replace(products, '{', ''), '}', '')), ','), 'CITEDB')
  ),
  ent_aff AS (
    SELECT a.sis_hq, a.customer_id, a.affil_id, a.affil_name
    FROM affiliations a JOIN entitled e ON a.customer_id = e.customer_id
  ),
  docs AS (
    SELECT eid, source_id, CASE WHEN regexp_full_match(trim(pub_year), '[+-]?[0-9]+') THEN TRY_CAST(trim(pub_year) AS INTEGER) END AS pub_year, affiliation_ids, "references"
    FROM curated WHERE pub_year IS NOT NULL AND pub_year <> ''
  ),
  inst AS (
    SELECT DISTINCT d.eid, d.source_id, d.pub_year, d."references", a.sis_hq, a.customer_id
    FROM (SELECT *, unnest(affiliation_ids) AS aff FROM docs) d
    JOIN ent_aff a ON d.aff = a.affil_id
  ),
  cited AS (
    SELECT i.sis_hq, CAST(p.source.srcid AS VARCHAR) AS source_id, i.pub_year, i.customer_id, i.ref AS reference
    FROM (SELECT sis_hq, customer_id, pub_year, unnest(list_transform("references", lambda r: r.eid)) AS ref FROM inst) i
    JOIN publications p ON i.ref = p.Eid
  ),
  report AS (
    SELECT sis_hq, source_id, pub_year, count(*) AS count, 'source' AS report_type, customer_id
    FROM inst WHERE sis_hq IS NOT NULL AND sis_hq <> ''
    GROUP BY sis_hq, source_id, pub_year, customer_id
    UNION ALL
    SELECT sis_hq, source_id, pub_year, count(*) AS count, 'reference' AS report_type, customer_id
    FROM cited WHERE source_id IS NOT NULL AND source_id <> ''
    GROUP BY sis_hq, source_id, pub_year, customer_id
  )
  SELECT c.sis_hq, c.source_id, s.sourcetitle, c.citations, c.cited_documents
  FROM (SELECT sis_hq, source_id, count(*) AS citations, count(DISTINCT reference) AS cited_documents
        FROM cited WHERE source_id IS NOT NULL GROUP BY sis_hq, source_id) c
  LEFT JOIN serial_sources s ON CAST(s.id AS VARCHAR) = c.source_id
),
institutions AS (
  SELECT DISTINCT TRY_CAST(trim(account_id) AS BIGINT) AS account_id, TRY_CAST(trim(sis_hq) AS BIGINT) AS sis_hq
  FROM accounts
  WHERE regexp_full_match(trim(account_id), '[+-]?[0-9]+') AND regexp_full_match(trim(sis_hq), '[+-]?[0-9]+')
),
issns AS (
  SELECT DISTINCT source_id, upper(replace(issn, '-', '')) AS issn
  FROM (SELECT id AS source_id, unnest(issn) AS issn FROM serial_sources
        UNION ALL SELECT id, unnest(eissn) FROM serial_sources)
),
refused AS (
  SELECT i.sis_hq, s.source_id, CAST(sum(d.total_ta) AS BIGINT) AS turnaways, CAST(sum(d.total_fta) AS BIGINT) AS requests
  FROM demand d
  JOIN institutions i ON i.account_id = d.account_id
  JOIN issns s ON s.issn = upper(replace(d.issn, '-', ''))
  WHERE s.issn <> '' AND (d.date_month BETWEEN 202209 AND 202212 OR d.date_month BETWEEN 202301 AND 202308)
  GROUP BY i.sis_hq, s.source_id
),
made AS (
  SELECT TRY_CAST(trim(sis_hq) AS BIGINT) AS sis_hq, source_id, CAST(sum(citations) AS BIGINT) AS citations
  FROM cited WHERE regexp_full_match(trim(sis_hq), '[+-]?[0-9]+')
  GROUP BY ALL
)
SELECT r.sis_hq, r.source_id, s.sourcetitle, r.turnaways, r.requests, coalesce(m.citations, 0) AS citations
FROM refused r
JOIN serial_sources s ON s.id = r.source_id
LEFT JOIN made m ON m.sis_hq = r.sis_hq AND m.source_id = CAST(r.source_id AS VARCHAR)
WHERE r.turnaways > 0

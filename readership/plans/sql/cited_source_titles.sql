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

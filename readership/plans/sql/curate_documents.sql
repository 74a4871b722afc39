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
)
SELECT * FROM curated

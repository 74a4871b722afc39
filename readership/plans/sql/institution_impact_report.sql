WITH received AS (
  SELECT cited, count(DISTINCT citing) AS citations
  FROM (SELECT Eid AS citing, unnest(citations) AS cited FROM publications)
  WHERE citing <> cited
  GROUP BY cited
),
docs AS (
  SELECT p.Eid, TRY_CAST(trim(p.pub_year) AS INTEGER) AS year, p.source.srcid AS srcid, p.Af, coalesce(r.citations, 0) AS citations
  FROM publications p LEFT JOIN received r ON r.cited = p.Eid
  WHERE regexp_full_match(trim(p.pub_year), '[+-]?[0-9]+')
),
subjects AS (
  SELECT DISTINCT id, subject FROM (SELECT id, unnest(asjc) AS subject FROM serial_sources) WHERE subject IS NOT NULL
),
rated AS (
  SELECT Eid, avg(CASE WHEN usual > 0 THEN citations / usual END) AS relative
  FROM (SELECT d.Eid, d.citations, avg(d.citations) OVER (PARTITION BY d.year, s.subject) AS usual
        FROM docs d JOIN subjects s ON s.id = d.srcid)
  GROUP BY Eid
),
places AS (
  SELECT DISTINCT TRY_CAST(trim(sis_hq) AS BIGINT) AS sis_hq, affil_id FROM affiliations
  WHERE regexp_full_match(trim(sis_hq), '[+-]?[0-9]+')
),
owned AS (
  SELECT DISTINCT p.sis_hq, d.Eid, d.citations
  FROM (SELECT Eid, citations, unnest(Af).afid AS afid FROM docs) d
  JOIN places p ON p.affil_id = CAST(d.afid AS VARCHAR)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sis_hq ORDER BY citations DESC) AS place FROM owned
)
SELECT o.sis_hq, count(*) AS documents, CAST(sum(o.citations) AS BIGINT) AS citations,
       count(*) FILTER (o.citations >= o.place) AS h_index, avg(r.relative) AS relative_impact
FROM ranked o LEFT JOIN rated r ON r.Eid = o.Eid
GROUP BY o.sis_hq

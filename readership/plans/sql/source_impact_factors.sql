WITH docs AS (
    SELECT Eid, source.srcid AS source_id, TRY_CAST(trim(pub_year) AS INTEGER) AS year, citations
    FROM publications
    WHERE source.srcid IS NOT NULL AND regexp_full_match(trim(pub_year), '[+-]?[0-9]+')
      AND TRY_CAST(trim(pub_year) AS INTEGER) IS NOT NULL
),
years AS (SELECT DISTINCT year FROM docs),
documents AS (
    SELECT d.source_id, y.year, count(*) AS documents
    FROM docs d JOIN years y ON d.year IN (y.year - 1, y.year - 2)
    GROUP BY ALL
),
refs AS (SELECT year, unnest(citations) AS Eid FROM docs),
received AS (
    SELECT d.source_id, r.year, count(*) AS citations
    FROM refs r JOIN docs d ON r.Eid = d.Eid AND d.year IN (r.year - 1, r.year - 2)
    GROUP BY ALL
)
SELECT CAST(source_id AS VARCHAR) AS source_id, year, documents, coalesce(citations, 0) AS citations,
       coalesce(citations, 0) / documents AS impact_factor
FROM documents LEFT JOIN received USING (source_id, year)

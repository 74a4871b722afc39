SELECT CAST(q.source.srcid AS VARCHAR) AS source_id,
       count(*) AS citations,
       count(DISTINCT c.cited_eid) AS cited_documents,
       count(DISTINCT c.citing_eid) AS citing_documents
FROM (SELECT Eid AS citing_eid, unnest(citations) AS cited_eid FROM publications) c
JOIN publications q ON c.cited_eid = q.Eid
WHERE q.source.srcid IS NOT NULL
GROUP BY q.source.srcid

SELECT c.citing_eid, c.citing_pub_year, c.cited_eid, CAST(p.source.srcid AS VARCHAR) AS cited_source_id
FROM (SELECT Eid AS citing_eid, pub_year AS citing_pub_year, unnest(citations) AS cited_eid FROM publications) c
JOIN publications p ON c.cited_eid = p.Eid

SELECT Eid AS eid, CAST(source.srcid AS VARCHAR) AS source_id FROM publications
WHERE Eid IN (85000000000, 85000000009, 85000000018, 85000000027, 1)

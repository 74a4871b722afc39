-- Pairs of documents that share at least half of the references that either has.
WITH refs AS (
    SELECT DISTINCT Eid, ref FROM (SELECT Eid, unnest(citations) AS ref FROM publications) WHERE ref IS NOT NULL
),
sizes AS (SELECT Eid, count(*) AS n FROM refs GROUP BY Eid),
pairs AS (
    SELECT a.Eid AS eid_a, b.Eid AS eid_b, count(*) AS shared
    FROM refs a JOIN refs b ON a.ref = b.ref AND a.Eid < b.Eid
    GROUP BY a.Eid, b.Eid
)
SELECT eid_a, eid_b, shared, shared / (x.n + y.n - shared) AS similarity
FROM pairs JOIN sizes x ON x.Eid = eid_a JOIN sizes y ON y.Eid = eid_b
WHERE 2 * shared >= x.n + y.n - shared

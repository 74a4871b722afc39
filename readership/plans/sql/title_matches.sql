-- The most similar catalogue title of each journal family whose ISSN the catalogue lacks.
WITH known AS (
    SELECT upper(replace(issn, '-', '')) AS key
    FROM (SELECT unnest(issn) AS issn FROM serial_sources UNION ALL SELECT unnest(eissn) FROM serial_sources)
),
families AS (
    SELECT Product_ID, Title, trim(regexp_replace(lower(Title), '[^\p{L}\p{N}]+', ' ', 'g')) AS compared
    FROM journal_families
    WHERE issn IS NULL OR upper(replace(issn, '-', '')) NOT IN (SELECT key FROM known WHERE key IS NOT NULL)
),
titles AS (
    SELECT trim(regexp_replace(lower(sourcetitle), '[^\p{L}\p{N}]+', ' ', 'g')) AS matched_title, count(*) AS sources
    FROM serial_sources WHERE sourcetitle IS NOT NULL GROUP BY ALL
),
family_parts AS (
    SELECT DISTINCT compared, substr(compared, i, 3) AS part
    FROM (SELECT compared, unnest(range(1, length(compared) - 1)) AS i FROM families)
),
title_parts AS (
    SELECT DISTINCT matched_title, substr(matched_title, i, 3) AS part
    FROM (SELECT matched_title, unnest(range(1, length(matched_title) - 1)) AS i FROM titles)
),
family_sizes AS (SELECT compared, count(*) AS n FROM family_parts GROUP BY compared),
title_sizes AS (SELECT matched_title, count(*) AS n FROM title_parts GROUP BY matched_title),
shares AS (
    SELECT compared, matched_title, count(*) AS shared
    FROM family_parts JOIN title_parts USING (part) GROUP BY compared, matched_title
),
ranked AS (
    SELECT compared, matched_title, shared / (f.n + t.n - shared) AS similarity,
           row_number() OVER (PARTITION BY compared ORDER BY shared / (f.n + t.n - shared) DESC, matched_title) AS place
    FROM shares JOIN family_sizes f USING (compared) JOIN title_sizes t USING (matched_title)
)
SELECT Product_ID, Title, matched_title, similarity, sources
FROM families JOIN ranked USING (compared) JOIN titles USING (matched_title)
WHERE place = 1 AND similarity >= 0.5

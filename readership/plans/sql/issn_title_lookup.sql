SELECT * FROM (SELECT DISTINCT issn, title FROM (SELECT unnest(issn) AS issn, sourcetitle AS title FROM serial_sources))
UNION ALL
SELECT * FROM (SELECT DISTINCT issn, title FROM (SELECT unnest(eissn) AS issn, sourcetitle AS title FROM serial_sources))

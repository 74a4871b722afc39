SELECT id, sourcetitle, sc_issn, eissn, unnest(asjc) AS asjc FROM (
  SELECT id, sourcetitle, sc_issn, unnest(eissn) AS eissn, asjc FROM (
    SELECT id, sourcetitle, unnest(issn) AS sc_issn, eissn, asjc FROM serial_sources))

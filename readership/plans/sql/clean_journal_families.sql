SELECT Product_ID, Title, PL3, replace(issn, '-', '') AS ISSN
FROM journal_families
WHERE PL3 IN ('Clinics', 'Seminars', 'Societies', 'Reviews', 'Letters', 'Annals', 'Proceedings')
  AND NOT coalesce(PL3 = 'Clinics' AND replace(issn, '-', '') IN ('21904417', '30512286', '1187302X', '44029915', '25681130', '39170048', '16307752', '2794563X'), false)

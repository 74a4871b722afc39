WITH entitled AS (
  SELECT customer_id FROM accounts
  WHERE list_contains(string_split(upper(products), ','), 'CITEDB')
  UNION ALL
  SELECT customer_id FROM super_accounts
  WHERE list_contains(string_split(upper(replace(replace(products, '{', ''), '}', '')), ','), 'CITEDB')
)
SELECT a.sis_hq, a.customer_id, a.affil_id, a.affil_name
FROM affiliations a JOIN entitled e ON a.customer_id = e.customer_id

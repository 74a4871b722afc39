WITH mapping AS (
    SELECT trim(account_id, ' ') AS account_id,
           coalesce(list_sort(list(DISTINCT customer_id) FILTER (customer_id != '')), []) AS customers,
           coalesce(list_sort(list(DISTINCT sis_hq) FILTER (sis_hq != '')), []) AS institutions
    FROM accounts GROUP BY 1
),
platforms AS (
    SELECT CAST(ACCOUNT_ID AS VARCHAR) AS account_id,
           coalesce(list_sort(list(DISTINCT ACCOUNT_CUSTOMER_ID) FILTER (ACCOUNT_CUSTOMER_ID != '')), []) AS customers,
           coalesce(list_sort(list(DISTINCT ACCOUNT_SIS_ID) FILTER (ACCOUNT_SIS_ID != '')), []) AS institutions
    FROM account_platforms GROUP BY 1
)
SELECT coalesce(m.account_id, p.account_id) AS account_id,
       CASE WHEN p.account_id IS NULL THEN 'mapping' WHEN m.account_id IS NULL THEN 'view' ELSE 'both' END AS found_in,
       m.customers = p.customers AS customer_agrees,
       m.institutions = p.institutions AS institution_agrees
FROM mapping m FULL JOIN platforms p ON m.account_id = p.account_id

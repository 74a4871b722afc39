WITH months AS (
    SELECT Account_Number, lower(Type) AS usage_type, Dept_ID, Year,
           unnest([Jan, Feb, Mar, Apr, May, Jun, Jul, Aug, Sep, Oct, Nov, Dec]) AS value,
           unnest(range(1, 13)) AS month
    FROM platform_usage_wide
)
SELECT Account_Number AS account_number, usage_type, Year * 100 + month AS date_month,
       sum(value) AS usage, count(DISTINCT Dept_ID) AS departments
FROM months WHERE value IS NOT NULL GROUP BY ALL

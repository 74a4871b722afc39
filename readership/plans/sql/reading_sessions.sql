-- Sessions of each user: runs of events at most 30 minutes apart, with the distinct items in them.
WITH events AS (
    SELECT primary_user_id, nullif(pii, '') AS pii, try_cast(regexp_extract(timestamp, '^([+-]?[0-9]+)', 1) AS BIGINT) AS secs
    FROM usage_events
    WHERE regexp_full_match(timestamp, '[+-]?[0-9]+([.][0-9]*)?') AND primary_user_id NOT IN ('', '-1')
),
marked AS (
    SELECT *, CASE WHEN secs - lag(secs) OVER w <= 1800 THEN 0 ELSE 1 END AS begins
    FROM events WHERE secs IS NOT NULL WINDOW w AS (PARTITION BY primary_user_id ORDER BY secs)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY primary_user_id ORDER BY secs ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT primary_user_id, min(secs) AS session_start, max(secs) AS session_end, count(DISTINCT pii) AS items
FROM numbered GROUP BY primary_user_id, session

WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY phone ORDER BY call_ts, call_id) AS n,
           count(*) OVER (PARTITION BY phone) AS total
    FROM (SELECT DISTINCT * FROM calls WHERE phone IS NOT NULL AND call_ts IS NOT NULL)
), unanswered AS (
    SELECT *, n - row_number() OVER (PARTITION BY phone ORDER BY n) AS island
    FROM numbered WHERE contacted IS DISTINCT FROM 1
)
SELECT phone, arg_min(call_id, n) AS first_call_id, min(call_ts) AS started_at,
       max(call_ts) AS ended_at, count(*) AS attempts, max(n) = max(total) AS still_open
FROM unanswered
GROUP BY phone, island
HAVING count(*) >= 10

WITH gaps AS (
    SELECT *, call_ts > lag(call_ts) OVER (PARTITION BY phone ORDER BY call_ts) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM dialer_log WHERE phone IS NOT NULL AND call_ts IS NOT NULL)
)
SELECT phone, min(call_ts) AS started_at, max(call_ts) AS ended_at, count(*) AS attempts, count(agent_id) AS answered
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY phone ORDER BY call_ts) AS burst FROM gaps)
GROUP BY phone, burst
HAVING count(*) >= 3

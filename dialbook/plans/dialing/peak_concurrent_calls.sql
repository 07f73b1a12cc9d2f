-- Calls in progress are those started so far less those ended so far.
WITH spans AS (
    SELECT DISTINCT call_id, campaign, call_ts, call_ts + to_seconds(duration_sec) AS ended_at
    FROM dialer_log WHERE campaign IS NOT NULL AND call_ts IS NOT NULL AND duration_sec > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY campaign ORDER BY call_ts) AS started,
           count(*) OVER (PARTITION BY campaign ORDER BY ended_at) AS ended
    FROM spans
)
SELECT campaign, call_ts::DATE AS call_day, count(*) AS calls_started, max(running) AS peak_calls,
       first(call_ts ORDER BY running DESC, call_ts) AS peak_at
FROM (SELECT s.campaign, s.call_ts, s.started - coalesce(e.ended, 0) AS running
      FROM counted s ASOF LEFT JOIN counted e ON s.campaign = e.campaign AND s.call_ts >= e.ended_at)
GROUP BY ALL

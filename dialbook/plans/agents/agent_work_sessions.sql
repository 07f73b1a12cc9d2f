-- Overlapping calls are merged into stretches first, and the stretches into sessions.
WITH spans AS (
    SELECT DISTINCT call_id, agent_id, call_ts, call_ts + to_seconds(greatest(duration_sec, 0)) AS hang_up
    FROM dialer_log WHERE agent_id IS NOT NULL AND call_ts IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(call_ts) - epoch_us(max(hang_up) OVER (
        PARTITION BY agent_id ORDER BY call_ts, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS idle
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (idle > 0) OVER w AS stretch, count(*) FILTER (idle > 1800e6) OVER w AS session
    FROM gaps WINDOW w AS (PARTITION BY agent_id ORDER BY call_ts, call_id)
), stretches AS (
    SELECT agent_id, session, min(call_ts) AS began, max(hang_up) AS finished, count(*) AS n
    FROM numbered GROUP BY agent_id, session, stretch
)
SELECT *, busy_sec * 1e6 / nullif(epoch_us(ended_at) - epoch_us(started_at), 0) AS occupancy
FROM (SELECT agent_id, min(began) AS started_at, max(finished) AS ended_at, sum(n)::BIGINT AS handled,
             sum(epoch_us(finished) - epoch_us(began)) / 1e6 AS busy_sec
      FROM stretches GROUP BY agent_id, session)

SELECT campaign, window_start, count(*) AS attempts, count(agent_id) AS answered,
       count(*) FILTER (duration_sec >= 180) AS long_calls, count(agent_id) / count(*) AS answer_rate
FROM (SELECT DISTINCT *, time_bucket(INTERVAL 15 MINUTE, call_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM dialer_log WHERE call_ts IS NOT NULL)
GROUP BY ALL

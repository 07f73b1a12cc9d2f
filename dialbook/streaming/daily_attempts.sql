SELECT call_ts::DATE AS call_day, campaign, count(*) AS attempts,
       coalesce(sum(duration_sec) FILTER (duration_sec > 0), 0)::BIGINT AS line_sec,
       count(*) FILTER (epoch_us(loaded_at) - epoch_us(call_ts) > 86400000000) AS late_attempts
FROM (SELECT DISTINCT * FROM dialer_log)
GROUP BY ALL

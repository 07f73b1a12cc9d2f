SELECT phone, max(recent) AS peak_load, count(*) AS calls_over_limit, min(call_ts) AS first_breach_at
FROM (SELECT phone, call_ts,
             count(*) OVER (PARTITION BY phone ORDER BY epoch_us(call_ts)
                            RANGE BETWEEN 168 * 3600000000 - 1 PRECEDING AND CURRENT ROW) AS recent
      FROM (SELECT DISTINCT call_id, phone, call_ts FROM dialer_log
            WHERE phone IS NOT NULL AND call_ts IS NOT NULL))
WHERE recent > 10
GROUP BY phone

SELECT phone, call_id, status, duration_sec, call_ts
FROM dialer_log
WHERE campaign = 'OUT1' AND strftime(call_ts, '%Y%m') = '202607' AND phone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY call_ts DESC, call_id) = 1

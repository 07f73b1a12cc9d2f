-- uses: month_calls
SELECT phone, count(*) OVER (PARTITION BY phone) AS attempts,
       call_id, status, priority, call_ts, managed, contacted, effective
FROM month_calls
WHERE phone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY priority NULLS FIRST, call_ts DESC NULLS LAST, call_id) = 1

SELECT DISTINCT call_id, issue, call_day
FROM (SELECT coalesce(c.call_id, d.call_id) AS call_id, coalesce(d.call_ts, c.call_ts)::DATE AS call_day,
             unnest(CASE WHEN c.call_id IS NULL THEN ['not_classified']
                         WHEN d.call_id IS NULL THEN ['not_in_log']
                         ELSE [if(c.phone IS DISTINCT FROM d.phone, 'phone', NULL),
                               if(c.status IS DISTINCT FROM d.status, 'status', NULL),
                               if(c.call_ts IS DISTINCT FROM d.call_ts, 'call_ts', NULL)] END) AS issue
      FROM calls c FULL JOIN dialer_log d ON c.call_id = d.call_id)
WHERE issue IS NOT NULL

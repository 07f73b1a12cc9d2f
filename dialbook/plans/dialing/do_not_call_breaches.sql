-- uses: statuses
SELECT DISTINCT call_id, phone, campaign, agent_id, call_ts, requested_at,
       (call_ts::DATE - requested_at::DATE)::INT AS days_after
FROM dialer_log
JOIN (SELECT phone, min(call_ts) AS requested_at FROM calls JOIN statuses USING (status)
      WHERE is_opt_out GROUP BY phone) USING (phone)
WHERE call_ts > requested_at

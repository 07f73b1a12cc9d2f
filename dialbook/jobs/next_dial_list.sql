-- uses: lead_facts
WITH waiting AS (
    SELECT phone, CASE WHEN is_callback THEN 'callback' WHEN tried IS NULL THEN 'new' ELSE 'retry' END AS queue,
           coalesce(tried, 0) AS attempts, last_call_ts
    FROM lead_facts
    LEFT JOIN statuses USING (status)
    LEFT JOIN (SELECT phone, count(DISTINCT call_id) AS tried, max(call_ts) AS last_call_ts
               FROM month_calls GROUP BY phone) USING (phone)
    ANTI JOIN (SELECT phone FROM calls JOIN statuses USING (status) WHERE is_opt_out) USING (phone)
    WHERE NOT sold AND effective IS DISTINCT FROM 1 AND phone <> '0000000000'
)
SELECT *, row_number() OVER (ORDER BY queue, attempts, last_call_ts NULLS FIRST, phone) AS dial_order
FROM waiting
ORDER BY dial_order

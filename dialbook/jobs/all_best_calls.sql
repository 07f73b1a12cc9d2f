-- The best call and the attempts of every period, campaign and phone.
SELECT period, campaign, phone, count(*) OVER (PARTITION BY period, campaign, phone) AS attempts,
       call_id, status, priority, call_ts, managed, contacted, effective
FROM calls
WHERE COLUMNS(['period', 'campaign', 'phone']) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY period, campaign, phone
                           ORDER BY priority NULLS FIRST, call_ts DESC NULLS LAST, call_id) = 1

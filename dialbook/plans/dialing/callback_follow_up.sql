-- uses: statuses
WITH dated AS (
    SELECT DISTINCT * FROM calls WHERE COLUMNS(['campaign', 'phone', 'call_ts']) IS NOT NULL
), instants AS (
    FROM dated QUALIFY row_number() OVER (PARTITION BY phone, campaign, call_ts ORDER BY call_id) = 1
)
SELECT p.call_id, p.phone, p.call_ts, n.call_id AS next_call_id, n.status AS next_status,
       (epoch_us(n.call_ts) - epoch_us(p.call_ts)) // 1000000 AS wait_sec,
       CASE WHEN wait_sec IS NULL THEN 'missed' WHEN wait_sec > 172800 THEN 'late' ELSE 'on_time' END AS verdict
FROM (FROM dated JOIN statuses USING (status) WHERE is_callback) p
ASOF LEFT JOIN instants n ON p.phone = n.phone AND p.campaign = n.campaign AND p.call_ts < n.call_ts

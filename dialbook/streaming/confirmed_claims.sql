-- uses: statuses
SELECT call_id, d.phone, d.agent_id, call_ts, sale_id IS NOT NULL AS confirmed, sale_date, sale_id
FROM (FROM dialer_log JOIN statuses USING (status) WHERE is_sale AND call_ts IS NOT NULL) d
LEFT JOIN raw_sales s ON s.phone = d.phone AND sale_date - call_ts::DATE BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY sale_date, sale_id) = 1

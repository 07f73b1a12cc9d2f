WITH everything AS (
    SELECT 'leads' AS source, assigned_on IS NULL AS undated,
           [phone, contact_phone, national_id, period, campaign, customer_name, city, segment, notes] AS texts,
           [lead_id::TEXT, tenure_months::TEXT, monthly_fee::TEXT, data_mb::TEXT, assigned_on::TEXT] AS rest
    FROM leads
    UNION ALL
    SELECT 'calls', call_ts IS NULL, [phone, status, period, campaign],
           [call_id::TEXT, managed::TEXT, contacted::TEXT, effective::TEXT, priority::TEXT,
            call_ts::TEXT, loaded_at::TEXT]
    FROM calls
    UNION ALL
    SELECT 'dialer_log', call_ts IS NULL, [phone, status, campaign, comments],
           [call_id::TEXT, duration_sec::TEXT, call_ts::TEXT, agent_id::TEXT, loaded_at::TEXT]
    FROM dialer_log
    UNION ALL
    SELECT 'dispositions', false, [status, disposition, contact_type], [] FROM dispositions
    UNION ALL
    SELECT 'raw_sales', sale_date IS NULL, [phone, national_id, plan, customer_name],
           [sale_id::TEXT, sale_date::TEXT, internet::TEXT, voice::TEXT, tv::TEXT, agent_id::TEXT,
            loaded_at::TEXT]
    FROM raw_sales
)
SELECT source, count(texts) AS row_count,
       count(DISTINCT texts || rest) FILTER (texts IS NOT NULL) AS distinct_rows,
       count(*) FILTER (undated) AS undated_rows,
       coalesce(sum(len(texts || rest) - list_count(texts || rest)), 0)::BIGINT AS null_values,
       coalesce(sum(strlen(array_to_string(texts, ''))), 0)::BIGINT AS text_bytes
FROM (SELECT unnest(['leads', 'calls', 'dialer_log', 'dispositions', 'raw_sales']) AS source)
LEFT JOIN everything USING (source)
GROUP BY source

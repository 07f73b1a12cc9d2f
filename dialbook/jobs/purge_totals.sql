-- uses: statuses
WITH everything AS (
    SELECT 'leads' AS source, if(regexp_full_match(period, '[0-9]{6}'), period, NULL) AS month,
           phone, contact_phone, [phone, contact_phone, national_id, customer_name, notes] AS personal
    FROM leads
    UNION ALL SELECT 'calls', if(regexp_full_match(period, '[0-9]{6}'), period, NULL), phone, NULL, [phone]
    FROM calls
    UNION ALL SELECT 'dialer_log', strftime(call_ts, '%Y%m'), phone, NULL, [phone, comments]
    FROM dialer_log
    UNION ALL SELECT 'raw_sales', strftime(sale_date, '%Y%m'), phone, NULL, [phone, national_id, customer_name]
    FROM raw_sales
), retained AS (
    SELECT unnest([phone, contact_phone]) AS phone FROM everything WHERE coalesce(month >= '202606', true)
    UNION SELECT phone FROM calls JOIN statuses USING (status) WHERE is_opt_out
), judged AS (
    SELECT *, coalesce(month < '202606', false) AND NOT EXISTS (FROM retained r WHERE r.phone = e.phone) AS purged
    FROM everything e
)
SELECT source, count(purged) AS row_count, count(*) FILTER (purged) AS purged_rows,
       coalesce(sum(list_count(personal)) FILTER (purged), 0)::BIGINT AS erased_values,
       count(DISTINCT phone) FILTER (NOT purged) AS phones_left
FROM (SELECT unnest(['leads', 'calls', 'dialer_log', 'raw_sales']) AS source)
LEFT JOIN judged USING (source)
GROUP BY source

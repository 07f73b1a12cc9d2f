WITH split AS (
    SELECT line_id, [nullif(trim(x, ' '), '') FOR x IN string_split(raw_line, ';')] AS f
    FROM lead_files WHERE line_no <> 1
), judged AS (
    SELECT *, CASE
        WHEN len(f) IS DISTINCT FROM 8 THEN 'field_count'
        WHEN strlen(f[1]) IS DISTINCT FROM 10 THEN 'phone'
        WHEN f[4] IS NULL OR NOT regexp_full_match(f[4], '[0-9]{4}(0[1-9]|1[0-2])') THEN 'period'
        WHEN f[5] IS NULL THEN 'campaign'
        WHEN NOT regexp_full_match(f[7], '[0-9]{1,8}([.][0-9]{1,2})?') THEN 'monthly_fee'
        WHEN f[8] LIKE '0000%' OR length(f[8]) <> 10
          OR f[8] IS DISTINCT FROM strftime(try_cast(f[8] AS DATE), '%Y-%m-%d') THEN 'assigned_on'
    END AS reject_reason
    FROM split
)
SELECT line_id, reject_reason, v[1] AS phone, v[2] AS contact_phone, v[3] AS national_id, v[4] AS period,
       v[5] AS campaign, v[6] AS customer_name, v[7]::DECIMAL(10, 2) AS monthly_fee, v[8]::DATE AS assigned_on
FROM (SELECT *, if(reject_reason IS NULL, f, NULL) AS v FROM judged)

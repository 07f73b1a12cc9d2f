-- uses: cohort_phones, month_calls
WITH candidates AS (
    SELECT DISTINCT lead_id, phone,
           [nullif(nullif(regexp_extract(regexp_replace(n, '[^0-9]', '', 'g'), '[0-9]{10}$'), ''), '0000000000')
            FOR n IN [phone, contact_phone]] AS numbers
    FROM leads
    WHERE period = '202607' AND campaign = 'XSELL' AND strlen(phone) IS DISTINCT FROM 10
), repaired AS (
    SELECT lead_id, phone, coalesce(numbers[1], numbers[2]) AS repaired_phone,
           CASE WHEN numbers[1] IS NOT NULL THEN 'phone'
                WHEN numbers[2] IS NOT NULL THEN 'contact_phone' END AS repaired_from
    FROM candidates
)
SELECT *, EXISTS (FROM cohort_phones c WHERE c.phone = repaired_phone) AS already_in_cohort,
       (SELECT count(*) FROM month_calls c WHERE c.phone = repaired_phone) AS attempts
FROM repaired

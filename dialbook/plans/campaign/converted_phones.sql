-- uses: cohort_rows, month_sales
WITH unlisted AS (
    FROM month_sales ANTI JOIN (FROM leads WHERE period = '202607') USING (phone)
), tested AS (
    SELECT contact_phone,
           EXISTS (FROM month_sales s WHERE s.phone = t.phone) AS by_phone,
           EXISTS (FROM unlisted s WHERE s.national_id = t.national_id) AS by_id
    FROM cohort_rows t
)
SELECT contact_phone, if(bool_or(by_phone), 'phone', 'national_id') AS matched_by
FROM tested
WHERE contact_phone IS NOT NULL AND (by_phone OR by_id)
GROUP BY contact_phone

-- uses: cohort_rows
SELECT phone, max(national_id) AS national_id FROM cohort_rows GROUP BY phone

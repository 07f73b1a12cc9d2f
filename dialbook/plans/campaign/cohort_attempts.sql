-- uses: month_calls, cohort_phones
SELECT phone, count(*) AS attempts FROM month_calls SEMI JOIN cohort_phones USING (phone) GROUP BY phone

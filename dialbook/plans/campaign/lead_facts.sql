-- uses: cohort_phones, best_calls, statuses, credited_sales
SELECT phone, national_id, status, managed, contacted, effective, disposition,
       by_phone IS NOT NULL AS sold, plan, internet, voice, tv
FROM cohort_phones
LEFT JOIN best_calls USING (phone)
LEFT JOIN credited_sales USING (phone)
LEFT JOIN statuses USING (status)

-- uses: cohort_rows, best_calls, statuses, converted_phones
SELECT l.*, coalesce(disposition, 'Sin Tipificacion') AS disposition, status AS best_status,
       call_ts AS best_call_ts, attempts, coalesce(contacted, 0) AS contacted,
       coalesce(effective, 0) AS effective,
       if(l.contact_phone IN (SELECT contact_phone FROM converted_phones), 'SI', 'NO') AS sale_confirmed
FROM cohort_rows l
JOIN best_calls ON best_calls.phone = l.contact_phone
LEFT JOIN statuses USING (status)

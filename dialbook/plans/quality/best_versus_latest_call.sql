-- uses: cohort_phones, best_calls, latest_calls
SELECT b.call_id IS NOT NULL AS has_best, b.status AS best_status,
       l.call_id IS NOT NULL AS has_latest, l.status AS latest_status, count(*) AS phones
FROM cohort_phones LEFT JOIN best_calls b USING (phone) LEFT JOIN latest_calls l USING (phone)
GROUP BY ALL

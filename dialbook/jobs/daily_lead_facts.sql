-- The lead facts as three mornings saw them, the last being the month's close.
-- uses: cohort_phones, month_calls, sale_credits, statuses
WITH mornings AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-07-30 06:00', TIMESTAMP '2026-08-01 06:00', INTERVAL 1 DAY)) AS as_of,
           phone
    FROM cohort_phones
), best AS (
    SELECT as_of, phone, status, managed, contacted, effective
    FROM mornings JOIN month_calls USING (phone)
    WHERE loaded_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, phone
                               ORDER BY priority NULLS FIRST, call_ts DESC NULLS LAST, call_id) = 1
), bought AS (
    SELECT as_of, m.phone, true AS credited, max(plan) AS plan, list_sum([max(internet), max(voice), max(tv)]) AS units
    FROM mornings m JOIN sale_credits s ON s.credited = m.phone AND loaded_at <= as_of
    GROUP BY as_of, m.phone
)
SELECT as_of, phone, status, managed, contacted, effective, folded, credited IS NOT NULL AS sold, plan,
       coalesce(units, 0)::BIGINT AS services
FROM mornings
LEFT JOIN best USING (as_of, phone)
LEFT JOIN bought USING (as_of, phone)
LEFT JOIN statuses USING (status)

-- Quotients are rounded half up in whole numbers, to avoid binary fractions.
-- uses: best_calls, statuses
WITH counted AS (
    SELECT disposition, count(DISTINCT contact_phone) AS leads, count(*) AS attempts,
           coalesce(sum(contacted), 0)::BIGINT AS contacts,
           count(*) FILTER (l.contact_phone IN (SELECT phone FROM raw_sales)) AS sales
    FROM leads l
    JOIN best_calls ON best_calls.phone = l.contact_phone
    LEFT JOIN statuses USING (status)
    WHERE l.period = '202607'
    GROUP BY disposition
)
SELECT disposition, leads, attempts,
       ((200 * attempts + leads) // (2 * leads)) / 100 AS attempts_per_lead, contacts, sales,
       ((20000 * sales + leads) // (2 * leads)) / 100 AS conversion_pct
FROM counted
ORDER BY leads DESC, disposition NULLS FIRST

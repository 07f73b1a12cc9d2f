-- Quotients are rounded half up in whole numbers, to avoid binary fractions.
-- uses: worked_lead_rows
WITH counted AS (
    SELECT s.disposition AS unlabelled, count(DISTINCT contact_phone) AS leads,
           sum(attempts)::BIGINT AS attempts, sum(contacted)::BIGINT AS contacts,
           count(*) FILTER (sale_confirmed = 'SI') AS sales
    FROM worked_lead_rows LEFT JOIN statuses s ON s.status = best_status
    GROUP BY s.disposition
)
SELECT coalesce(unlabelled, 'Sin Tipificacion') AS disposition, leads, attempts,
       ((200 * attempts + leads) // (2 * leads)) / 100 AS attempts_per_lead, contacts, sales,
       ((20000 * sales + leads) // (2 * leads)) / 100 AS conversion_pct,
       row_number() OVER (ORDER BY leads DESC, unlabelled NULLS FIRST) AS place
FROM counted

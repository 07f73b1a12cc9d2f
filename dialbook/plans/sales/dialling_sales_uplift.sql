-- uses: lead_facts, recent_assignments, month_calls
WITH segments AS (
    SELECT segment, count(*) FILTER (called) AS dialled,
           count(*) FILTER (called AND sold) AS dialled_sales,
           count(*) FILTER (NOT called) AS undialled,
           count(*) FILTER (NOT called AND sold) AS undialled_sales,
           dialled_sales / nullif(dialled, 0) AS p, undialled_sales / nullif(undialled, 0) AS q
    FROM (SELECT segment, sold, EXISTS (FROM month_calls c WHERE c.phone = f.phone) AS called
          FROM lead_facts f JOIN recent_assignments USING (phone))
    GROUP BY segment
)
SELECT * EXCLUDE (p, q), p - q AS uplift,
       sqrt(p * (1 - p) / dialled + q * (1 - q) / undialled) AS std_error,
       (p - q) * dialled AS extra_sales
FROM segments

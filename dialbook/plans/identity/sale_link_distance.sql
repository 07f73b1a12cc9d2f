-- uses: identity_links, current_orders, cohort_phones
WITH RECURSIVE nearest (node, hops, origin) USING KEY (node) AS (
    SELECT 'p' || phone, 0, phone FROM cohort_phones WHERE 'p' || phone IN (SELECT a FROM identity_links)
    UNION ALL
    SELECT b, min(hops) + 1, min(origin)
    FROM nearest JOIN identity_links ON a = node
    WHERE b NOT IN (SELECT node FROM recurring.nearest)
    GROUP BY b
), ends AS (
    SELECT sale_id, unnest(['p' || phone, 'i' || national_id]) AS node
    FROM current_orders WHERE strftime(sale_date, '%Y%m') = '202607'
)
SELECT sale_id, hops, origin AS lead_phone
FROM ends LEFT JOIN nearest USING (node)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY hops NULLS LAST, origin) = 1

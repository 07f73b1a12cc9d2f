-- Percentages are rounded half up in whole numbers, to avoid binary fractions.
-- uses: month_sales
WITH counted AS (
    SELECT plan, count(phone) AS total_sales,
           count(*) FILTER (phone IN (SELECT contact_phone FROM leads WHERE period = '202607')) AS in_base
    FROM month_sales
    GROUP BY plan
)
SELECT 'XSELL' AS campaign, plan, total_sales, in_base,
       ((20000 * in_base + total_sales) // nullif(2 * total_sales, 0)) / 100 AS in_base_pct,
       total_sales - in_base AS out_of_base,
       ((20000 * out_of_base + total_sales) // nullif(2 * total_sales, 0)) / 100 AS out_of_base_pct
FROM counted
ORDER BY total_sales DESC, plan NULLS FIRST

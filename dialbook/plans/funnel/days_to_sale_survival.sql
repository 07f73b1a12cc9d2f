-- uses: cohort_rows, month_sales
WITH starts AS (
    SELECT phone, min(assigned_on) AS delivered FROM cohort_rows GROUP BY phone
), watched AS (
    SELECT min(sale_date) IS NOT NULL AS bought,
           coalesce(min(sale_date), DATE '2026-07-31') - delivered AS waited
    FROM starts l LEFT JOIN month_sales s ON s.phone = l.phone AND sale_date >= delivered
    WHERE strftime(delivered, '%Y%m') = '202607'
    GROUP BY l.phone, delivered
), days AS (
    SELECT day_offset::INT AS day_offset, count(waited) AS at_risk,
           count(*) FILTER (bought AND waited = day_offset) AS sold
    FROM range(31) AS offsets (day_offset) LEFT JOIN watched ON waited >= day_offset
    GROUP BY ALL
)
SELECT *, product(if(at_risk = 0, 1, 1 - sold / at_risk)) OVER (ORDER BY day_offset) AS share_unsold
FROM days
ORDER BY day_offset

-- uses: credited_sales
SELECT 'XSELL' AS campaign, plan, count(*) AS total_sales, count(*) AS in_base,
       100::DOUBLE AS in_base_pct, 0::BIGINT AS out_of_base, 0::DOUBLE AS out_of_base_pct
FROM credited_sales
GROUP BY plan
ORDER BY in_base DESC, plan NULLS FIRST

WITH assignments AS (
    SELECT DISTINCT period, phone, dense_rank() OVER (PARTITION BY phone ORDER BY period)::INT AS times_assigned
    FROM leads
    WHERE campaign = 'XSELL' AND strlen(phone) = 10 AND regexp_full_match(period, '[0-9]{6}')
), purchases AS (
    SELECT phone, strftime(sale_date, '%Y%m') AS period FROM raw_sales
)
SELECT period, times_assigned, count(*) AS leads,
       count(*) FILTER (EXISTS (FROM calls c WHERE c.phone = a.phone AND c.period = a.period
                                               AND campaign = 'HOME' AND effective = 1)) AS reached,
       count(*) FILTER (EXISTS (FROM purchases p WHERE p.phone = a.phone AND p.period = a.period)) AS sold,
       count(*) FILTER (EXISTS (FROM purchases p WHERE p.phone = a.phone AND p.period < a.period)) AS bought_before
FROM assignments a
GROUP BY period, times_assigned

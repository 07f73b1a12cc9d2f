-- uses: month_calls, credited_sales
WITH days AS (
    SELECT DATE '2026-07-01' + unnest(range(31))::INT AS report_day
), standing AS (
    SELECT report_day, managed, contacted, effective
    FROM (FROM month_calls SEMI JOIN cohort_phones USING (phone)) JOIN days ON call_ts::DATE <= report_day
    QUALIFY row_number() OVER (PARTITION BY report_day, phone ORDER BY priority NULLS FIRST, call_ts DESC, call_id) = 1
)
SELECT report_day, coalesce(sum(managed), 0)::BIGINT AS leads_managed,
       coalesce(sum(contacted), 0)::BIGINT AS leads_contacted,
       coalesce(sum(effective), 0)::BIGINT AS effective_contacts,
       (SELECT count(*) FROM credited_sales WHERE first_sale_date <= report_day) AS sales
FROM days LEFT JOIN standing USING (report_day)
GROUP BY report_day
ORDER BY report_day

-- uses: statuses, current_orders
WITH work AS (
    SELECT DISTINCT strftime(call_ts, '%Y%m') AS work_month, agent_id, call_id, duration_sec, is_effective, folded
    FROM dialer_log LEFT JOIN statuses USING (status)
    UNION ALL BY NAME
    SELECT strftime(sale_date, '%Y%m') AS work_month, agent_id, sale_id FROM current_orders
)
SELECT work_month, agent_id, count(call_id) AS handled,
       count(*) FILTER (is_effective AND duration_sec >= 180) AS long_effective,
       count(*) FILTER (starts_with(folded, 'VENTA')) AS claimed_sales,
       avg(duration_sec) FILTER (duration_sec >= 0) AS mean_duration_sec, count(sale_id) AS booked_sales,
       rank() OVER (PARTITION BY work_month ORDER BY count(sale_id) DESC) AS sales_rank
FROM work
WHERE work_month IS NOT NULL AND agent_id IS NOT NULL
GROUP BY work_month, agent_id

WITH records AS (
    SELECT DISTINCT 'calls' AS source, call_id, call_ts::DATE AS event_day, loaded_at FROM calls
    UNION ALL
    SELECT DISTINCT 'dialer_log', call_id, call_ts::DATE, loaded_at FROM dialer_log
    UNION ALL
    (SELECT DISTINCT ON (sale_id) 'raw_sales', sale_id, sale_date, loaded_at
     FROM raw_sales ORDER BY sale_id, loaded_at)
), waits AS (
    SELECT source, event_day,
           greatest(loaded_at::DATE - event_day + (loaded_at::TIME > TIME '06:00')::INT, 1)::INT AS wait
    FROM records WHERE event_day IS NOT NULL
)
SELECT source, event_day, count(*) AS records, count(*) FILTER (wait = 1) AS on_time,
       on_time / count(*) AS on_time_share,
       list(wait ORDER BY wait)[(99 * count(*) + 99) // 100] AS settled_days, max(wait) AS max_days
FROM waits GROUP BY source, event_day

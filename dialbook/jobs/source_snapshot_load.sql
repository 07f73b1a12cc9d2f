SELECT source, if(regexp_full_match(code, '[0-9]{6}'), code, 'unknown') AS data_month,
       count(*) AS row_count, count(DISTINCT phone) AS phones
FROM (SELECT 'leads' AS source, period AS code, phone FROM leads
      UNION ALL SELECT 'calls', period, phone FROM calls
      UNION ALL SELECT 'dialer_log', strftime(call_ts, '%Y%m'), phone FROM dialer_log
      UNION ALL SELECT 'raw_sales', strftime(sale_date, '%Y%m'), phone FROM raw_sales)
GROUP BY ALL
UNION ALL
SELECT 'dispositions', 'all', count(*), NULL FROM dispositions HAVING count(*) > 0

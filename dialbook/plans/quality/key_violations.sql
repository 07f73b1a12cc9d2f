-- uses: month_calls, month_sales
WITH assigned AS (FROM leads WHERE period = '202607' AND campaign = 'XSELL')
SELECT check_name, key_value, count(*) AS row_count
FROM (SELECT 'lead_phone' AS check_name, phone AS key_value FROM assigned
      UNION ALL SELECT 'lead_contact_phone', contact_phone FROM assigned
      UNION ALL SELECT 'sale_phone', phone FROM month_sales
      UNION ALL SELECT 'tree_status', status FROM dispositions
      UNION ALL SELECT 'call_id', call_id::VARCHAR FROM month_calls
      UNION ALL SELECT 'dialled_phone', phone FROM month_calls WHERE phone IS NULL)
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1

WITH cells AS (
    SELECT 'leads' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM leads)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'calls', * FROM (SELECT COLUMNS(*)::VARCHAR FROM calls)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dialer_log', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dialer_log)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dispositions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dispositions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_sales', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sales)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name AS source, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('leads', 'calls', 'dialer_log', 'dispositions', 'raw_sales')
)
SELECT d.source, d.column_name, count(c.source) AS row_count,
       count(c.source) - count(value) AS null_values, count(DISTINCT value) AS distinct_values,
       if(is_text, count(*) FILTER (value = ''), NULL) AS empty_values,
       if(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_values,
       if(is_text, max(strlen(value)), NULL) AS max_bytes
FROM declared d
LEFT JOIN cells c ON c.source = d.source AND c.column_name = d.column_name
GROUP BY d.source, d.column_name, is_text

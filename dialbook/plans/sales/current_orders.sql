-- Each order's most recently loaded version.
FROM raw_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1

-- uses: current_orders
WITH pairs AS (
    SELECT DISTINCT sale_id, call_id, call_ts, campaign, effective, (sale_date - call_ts::DATE)::INT AS days_to_sale
    FROM current_orders JOIN calls USING (phone)
    WHERE sale_date - call_ts::DATE BETWEEN 0 AND 30
), touches AS (
    FROM pairs WHERE effective = 1
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY call_ts DESC, call_id) = 1
)
SELECT sale_id, (SELECT count(*) FROM pairs p WHERE p.sale_id = o.sale_id) AS attempts,
       call_id, call_ts, campaign, days_to_sale
FROM current_orders o LEFT JOIN touches USING (sale_id)

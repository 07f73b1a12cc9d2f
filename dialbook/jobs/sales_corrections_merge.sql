-- uses: current_orders
SELECT sale_id, phone, national_id, sale_date, plan, internet, voice, tv, loaded_at, first_loaded_at, versions
FROM current_orders
JOIN (SELECT sale_id, min(loaded_at) AS first_loaded_at, count(DISTINCT loaded_at) AS versions
      FROM raw_sales GROUP BY sale_id) USING (sale_id)

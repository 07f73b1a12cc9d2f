-- uses: sale_credits
SELECT sale_id, loaded_at,
       CASE bool_or(by_phone) WHEN true THEN 'phone' WHEN false THEN 'national_id' ELSE 'none' END AS matched_by,
       count(DISTINCT credited) AS credited_phones, min(credited) AS first_phone
FROM month_sales LEFT JOIN sale_credits USING (sale_id, loaded_at)
GROUP BY sale_id, loaded_at

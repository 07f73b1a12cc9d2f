-- uses: sale_credits
SELECT credited AS phone, max(plan) AS plan, max(internet) AS internet, max(voice) AS voice,
       max(tv) AS tv, min(sale_date) AS first_sale_date, bool_or(by_phone) AS by_phone
FROM sale_credits
GROUP BY credited

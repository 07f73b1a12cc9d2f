-- uses: credited_sales, converted_phones
SELECT phone, min(rule) AS credited_by
FROM (SELECT phone, 'dashboard' AS rule FROM credited_sales
      UNION ALL SELECT contact_phone, 'export' FROM converted_phones)
GROUP BY phone
HAVING count(*) = 1

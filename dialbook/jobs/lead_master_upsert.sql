SELECT phone, min(period) AS first_period, max(period) AS last_period, count(DISTINCT period) AS periods,
       list(lead_id ORDER BY period DESC, lead_id DESC)[1] AS lead_id,
       list(campaign ORDER BY period DESC, lead_id DESC)[1] AS campaign,
       list(contact_phone ORDER BY contact_phone IS NULL, period DESC, lead_id DESC)[1] AS contact_phone,
       list(national_id ORDER BY national_id IS NULL, period DESC, lead_id DESC)[1] AS national_id
FROM leads
WHERE strlen(phone) = 10 AND regexp_full_match(period, '[0-9]{6}')
GROUP BY phone

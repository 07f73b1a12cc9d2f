-- Each sale row beside every cohort phone that the dashboard credits with it.
-- uses: month_sales, cohort_phones
WITH keyed AS (
    SELECT *, EXISTS (FROM cohort_phones c WHERE c.phone = s.phone) AS by_phone FROM month_sales s
), lead_keys AS (
    SELECT phone AS credited, unnest([true, false]) AS by_phone, unnest([phone, national_id]) AS value
    FROM cohort_phones
)
SELECT s.*, k.credited
FROM keyed s
JOIN lead_keys k ON k.by_phone = s.by_phone AND k.value = if(s.by_phone, s.phone, s.national_id)

-- uses: contact_funnel, plan_mix, lead_no_sale_reasons
SELECT list_position(['leads_delivered', 'leads_managed', 'leads_contacted', 'effective_contacts',
                      'non_effective_contacts', 'no_contacts', 'households_5116', 'services_5116',
                      'households_5143', 'services_5143', 'households_other', 'services_other',
                      'sales'], metric)::INT AS metric_id, metric, value
FROM (UNPIVOT (FROM contact_funnel UNION ALL BY NAME FROM plan_mix)
      ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL
SELECT metric_id, metric, count(phone)
FROM reason_patterns LEFT JOIN lead_no_sale_reasons USING (metric_id, metric)
GROUP BY metric_id, metric
ORDER BY metric_id

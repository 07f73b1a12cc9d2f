-- uses: all_best_calls
SELECT l.period, lead_campaign, count(*) AS leads_delivered,
       coalesce(sum(managed), 0)::BIGINT AS leads_managed,
       coalesce(sum(contacted), 0)::BIGINT AS leads_contacted,
       coalesce(sum(effective), 0)::BIGINT AS effective_contacts,
       count(*) FILTER (contacted = 1 AND coalesce(effective, 0) = 0) AS non_effective_contacts,
       count(*) FILTER (managed = 1 AND coalesce(contacted, 0) = 0) AS no_contacts
FROM (SELECT DISTINCT period, phone, lead_campaign, call_campaign
      FROM leads JOIN campaign_codes ON campaign = lead_campaign
      WHERE period IS NOT NULL AND strlen(phone) = 10) l
LEFT JOIN all_best_calls b ON b.period = l.period AND b.campaign = call_campaign AND b.phone = l.phone
GROUP BY ALL

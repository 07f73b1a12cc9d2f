-- The metrics of every campaign in every month from April to July 2026.
-- uses: statuses, reason_patterns
WITH cohorts AS (
    SELECT unnest(['202604', '202605', '202606', '202607']) AS period, lead_campaign, call_campaign
    FROM campaign_codes
), members AS (
    SELECT c.*, phone, max(national_id) AS national_id
    FROM cohorts c JOIN leads l ON l.period = c.period AND l.campaign = c.lead_campaign
    WHERE strlen(phone) = 10
    GROUP BY ALL
), best AS (
    SELECT period, campaign AS call_campaign, phone, status, managed, contacted, effective
    FROM calls
    QUALIFY row_number() OVER (PARTITION BY period, campaign, phone
                               ORDER BY priority NULLS FIRST, call_ts DESC NULLS LAST, call_id) = 1
), offered AS (
    SELECT period, lead_campaign, s.* FROM raw_sales s JOIN cohorts ON period = strftime(sale_date, '%Y%m')
), credits AS (
    SELECT period, lead_campaign, phone, plan, internet, voice, tv FROM offered
    UNION ALL
    SELECT period, lead_campaign, m.phone, plan, internet, voice, tv
    FROM (FROM offered ANTI JOIN members USING (period, lead_campaign, phone))
    JOIN members m USING (period, lead_campaign, national_id)
), sold AS (
    SELECT period, lead_campaign, phone, max(internet) = 1 AS household,
           coalesce(regexp_extract(max(plan), '^(5116|5143)(_F)?$', 1), '') AS family,
           list_sum([max(internet), max(voice), max(tv)]) AS units
    FROM credits
    GROUP BY ALL
), facts AS (
    FROM cohorts
    LEFT JOIN members USING (period, lead_campaign, call_campaign)
    LEFT JOIN best USING (period, call_campaign, phone)
    LEFT JOIN sold USING (period, lead_campaign, phone)
), shares AS (
    SELECT period, lead_campaign, unnest(range(1, 14)) AS metric_id,
           unnest(['leads_delivered', 'leads_managed', 'leads_contacted', 'effective_contacts',
                   'non_effective_contacts', 'no_contacts', 'households_5116', 'services_5116',
                   'households_5143', 'services_5143', 'households_other', 'services_other',
                   'sales']) AS metric,
           unnest([(phone IS NOT NULL)::INT, managed, contacted, effective,
                   (contacted = 1 AND coalesce(effective, 0) = 0)::INT,
                   (managed = 1 AND coalesce(contacted, 0) = 0)::INT,
                   (family = '5116' AND household)::INT, if(family = '5116', units, 0),
                   (family = '5143' AND household)::INT, if(family = '5143', units, 0),
                   (family = '' AND household)::INT, if(family = '', units, 0),
                   (family IS NOT NULL)::INT]) AS share
    FROM facts
    UNION ALL
    SELECT period, lead_campaign, metric_id, metric, if(regexp_matches(folded, pattern), spoken_to, 0)
    FROM (SELECT period, lead_campaign, folded, count(*) FILTER (effective = 1) AS spoken_to,
                 unnest((SELECT list(r) FROM reason_patterns r), recursive := true)
          FROM facts LEFT JOIN statuses USING (status)
          GROUP BY period, lead_campaign, folded)
)
SELECT period, lead_campaign, metric_id::INT AS metric_id, metric,
       coalesce(sum(share), 0)::BIGINT AS value
FROM shares
GROUP BY ALL

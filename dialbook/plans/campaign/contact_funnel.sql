-- uses: cohort_phones, best_calls
SELECT count(*) AS leads_delivered,
       coalesce(sum(managed), 0)::BIGINT AS leads_managed,
       coalesce(sum(contacted), 0)::BIGINT AS leads_contacted,
       coalesce(sum(effective), 0)::BIGINT AS effective_contacts,
       count(*) FILTER (contacted = 1 AND coalesce(effective, 0) = 0) AS non_effective_contacts,
       count(*) FILTER (managed = 1 AND coalesce(contacted, 0) = 0) AS no_contacts
FROM cohort_phones
LEFT JOIN best_calls USING (phone)

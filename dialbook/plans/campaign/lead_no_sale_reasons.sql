-- uses: lead_facts, reason_patterns
SELECT phone, metric_id, metric
FROM lead_facts
JOIN (FROM statuses JOIN reason_patterns ON regexp_matches(folded, pattern)) USING (status)
WHERE effective = 1

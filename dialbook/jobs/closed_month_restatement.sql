-- uses: daily_lead_facts, lead_facts
SELECT phone, o.status AS old_status, n.status AS new_status, o.effective AS old_effective,
       n.effective AS new_effective, o.sold AS old_sold, n.sold AS new_sold, o.plan AS old_plan,
       n.plan AS new_plan, o.services AS old_services,
       coalesce(list_sum([internet, voice, tv]), 0)::BIGINT AS new_services
FROM daily_lead_facts o JOIN lead_facts n USING (phone)
WHERE as_of = TIMESTAMP '2026-08-01 06:00'
  AND (old_status, old_effective, old_sold, old_plan, old_services)
      IS DISTINCT FROM (new_status, new_effective, new_sold, new_plan, new_services)

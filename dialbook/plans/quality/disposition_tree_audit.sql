-- uses: statuses
SELECT status, disposition, contact_type,
       (SELECT count(*) FROM dispositions t WHERE t.status = s.status) AS tree_rows,
       (SELECT count(*) FROM calls t WHERE t.status = s.status) AS call_rows,
       (SELECT count(*) FROM dialer_log t WHERE t.status = s.status) AS dialer_rows,
       (SELECT greatest(count(DISTINCT t.disposition), count(DISTINCT t.contact_type)) > 1
        FROM dispositions t WHERE t.status = s.status) AS conflicting,
       (SELECT count(*) FROM calls t WHERE t.status = s.status
          AND coalesce(effective = 1, false) <> coalesce(is_effective, false)) AS flag_mismatches
FROM (SELECT status FROM dispositions UNION SELECT status FROM calls UNION SELECT status FROM dialer_log) s
LEFT JOIN statuses USING (status)
WHERE status IS NOT NULL

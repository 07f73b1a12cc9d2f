WITH slots AS (
    SELECT campaign, isodow(call_ts)::INT AS weekday_no, hour(call_ts)::INT AS hour_of_day,
           count(*) AS attempts, count(DISTINCT phone) AS phones,
           count(*) FILTER (contacted = 1) AS contacts, count(*) FILTER (effective = 1) AS effective_contacts
    FROM (SELECT DISTINCT * FROM calls WHERE call_ts IS NOT NULL)
    GROUP BY ALL
)
SELECT *, contacts / attempts AS contact_rate,
       contact_rate * sum(attempts) OVER c / nullif(sum(contacts) OVER c, 0) AS lift
FROM slots
WINDOW c AS (PARTITION BY campaign)

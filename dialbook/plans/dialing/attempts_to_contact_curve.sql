WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY period, campaign, phone ORDER BY call_ts, call_id) AS n
    FROM (SELECT DISTINCT * FROM calls WHERE COLUMNS(['period', 'campaign', 'phone', 'call_ts']) IS NOT NULL)
), kept AS (
    FROM numbered
    QUALIFY n <= coalesce(min(n) FILTER (contacted = 1) OVER (PARTITION BY period, campaign, phone), n)
), curve AS (
    SELECT campaign, least(n, 20)::INT AS attempt_no, count(*) AS attempts,
           count(*) FILTER (contacted = 1) AS first_contacts
    FROM kept GROUP BY ALL
)
SELECT *, first_contacts / attempts AS contact_rate,
       sum(first_contacts) OVER (PARTITION BY campaign ORDER BY attempt_no)
           / (SELECT attempts FROM curve f WHERE f.campaign = curve.campaign AND f.attempt_no = 1) AS reached_share
FROM curve

-- Each fully described call once, numbered within its journey.
SELECT *, row_number() OVER (PARTITION BY period, campaign, phone ORDER BY call_ts, call_id) AS n
FROM (SELECT DISTINCT * FROM calls
      WHERE COLUMNS(['period', 'campaign', 'phone', 'status', 'call_ts']) IS NOT NULL)

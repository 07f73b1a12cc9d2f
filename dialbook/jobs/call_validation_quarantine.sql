SELECT call_id, reasons, count(*) AS copies
FROM (SELECT call_id, concat_ws(',',
          if(strlen(phone) = 10, NULL, 'phone'),
          if(status IN (SELECT status FROM dispositions), NULL, 'status'),
          if(concat_ws(' ', managed, contacted, effective) IN ('0 0 0', '1 0 0', '1 1 0', '1 1 1'), NULL, 'flags'),
          if(priority IS NULL, 'priority', NULL),
          if(call_ts IS NULL, 'call_ts', NULL),
          if(period IS NULL OR period <> strftime(call_ts, '%Y%m'), 'period', NULL),
          if(campaign IN (SELECT call_campaign FROM campaign_codes), NULL, 'campaign')) AS reasons
      FROM calls)
WHERE reasons <> ''
GROUP BY ALL

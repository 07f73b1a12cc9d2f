-- uses: journey_calls
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS share,
       avg(epoch_us(b.call_ts) - epoch_us(a.call_ts)) / 1e6 AS mean_gap_sec
FROM journey_calls a
JOIN journey_calls b ON a.period = b.period AND a.campaign = b.campaign AND a.phone = b.phone AND a.n + 1 = b.n
GROUP BY a.status, b.status

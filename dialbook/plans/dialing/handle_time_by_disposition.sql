-- uses: statuses
SELECT disposition, call_count, mean_sec,
       sorted[(50 * call_count + 99) // 100] AS p50_sec, sorted[(90 * call_count + 99) // 100] AS p90_sec,
       sorted[(99 * call_count + 99) // 100] AS p99_sec, long_share
FROM (SELECT disposition, count(*) AS call_count, avg(duration_sec) AS mean_sec,
             list(duration_sec ORDER BY duration_sec) AS sorted, avg((duration_sec >= 180)::INT) AS long_share
      FROM (SELECT DISTINCT * FROM dialer_log WHERE duration_sec >= 0) LEFT JOIN statuses USING (status)
      GROUP BY disposition)

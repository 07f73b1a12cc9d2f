WITH shifts AS (
    SELECT DISTINCT shift_id, agent_id, starts_at, ends_at, starts_at::DATE AS work_day
    FROM agent_shifts WHERE agent_id IS NOT NULL AND ends_at > starts_at
), taken AS (
    SELECT DISTINCT call_id, agent_id, call_ts, call_ts::DATE AS work_day
    FROM dialer_log WHERE agent_id IS NOT NULL AND call_ts IS NOT NULL
), covered AS (
    SELECT shift_id, call_id FROM shifts JOIN taken USING (agent_id)
    WHERE starts_at <= call_ts AND call_ts < ends_at
), rostered AS (
    SELECT agent_id, work_day, count(*) AS shifts,
           count(*) FILTER (shift_id NOT IN (SELECT shift_id FROM covered)) AS idle_shifts,
           sum(greatest(epoch_us(ends_at) - epoch_us(greatest(starts_at, reach)), 0)) AS micros
    FROM (SELECT *, max(ends_at) OVER (PARTITION BY agent_id, work_day ORDER BY starts_at, shift_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
          FROM shifts)
    GROUP BY ALL
), worked AS (
    SELECT agent_id, work_day, count(*) AS handled,
           count(*) FILTER (call_id NOT IN (SELECT call_id FROM covered)) AS off_roster_calls
    FROM taken GROUP BY ALL
)
SELECT agent_id, work_day, coalesce(shifts, 0) AS shifts, coalesce(idle_shifts, 0) AS idle_shifts,
       coalesce(micros // 1000000, 0)::BIGINT AS rostered_sec, coalesce(handled, 0) AS handled,
       coalesce(off_roster_calls, 0) AS off_roster_calls
FROM rostered FULL JOIN worked USING (agent_id, work_day)

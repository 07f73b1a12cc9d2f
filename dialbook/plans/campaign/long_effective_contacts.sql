-- uses: cohort_rows, latest_calls, statuses
SELECT phone, national_id, status, disposition, duration_sec, call_ts
FROM cohort_rows JOIN latest_calls USING (phone) JOIN statuses USING (status)
WHERE is_effective AND duration_sec >= 180

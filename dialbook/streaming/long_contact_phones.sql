-- uses: cohort_phones, latest_calls, statuses
SELECT phone, call_id, status, disposition, duration_sec, call_ts
FROM cohort_phones JOIN latest_calls USING (phone) JOIN statuses USING (status)
WHERE is_effective AND duration_sec >= 180

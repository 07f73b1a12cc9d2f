-- uses: month_calls
WITH ranked AS (
    SELECT DISTINCT phone, call_id, status, loaded_at,
           dense_rank() OVER (PARTITION BY phone
                              ORDER BY priority NULLS FIRST, call_ts DESC NULLS LAST, call_id) AS place
    FROM month_calls WHERE phone IS NOT NULL
), leaders AS (
    FROM ranked QUALIFY place = min(place) OVER (PARTITION BY phone ORDER BY loaded_at)
)
SELECT phone, (row_number() OVER w)::INT AS version, call_id, status, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM leaders
WINDOW w AS (PARTITION BY phone ORDER BY loaded_at)

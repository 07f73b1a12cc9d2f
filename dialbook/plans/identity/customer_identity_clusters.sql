-- uses: identity_links
WITH RECURSIVE reach AS (
    SELECT a, b FROM identity_links WHERE a LIKE 'p%'
    UNION
    SELECT r.a, l.b FROM reach r JOIN identity_links l ON l.a = r.b
)
SELECT a[2:] AS phone, min(b[2:]) FILTER (b LIKE 'p%') AS cluster_phone,
       count(*) FILTER (b LIKE 'p%') AS cluster_phones, count(*) FILTER (b LIKE 'i%') AS cluster_ids
FROM reach
GROUP BY a

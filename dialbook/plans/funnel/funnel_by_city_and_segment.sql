-- uses: lead_facts, recent_assignments
SELECT ['city_segment', 'city', 'segment', 'total'][grouping(city, segment) + 1] AS breakdown,
       city, segment, count(*) AS leads, coalesce(sum(managed), 0)::BIGINT AS managed,
       coalesce(sum(contacted), 0)::BIGINT AS contacted, coalesce(sum(effective), 0)::BIGINT AS effective,
       count(*) FILTER (sold) AS sales,
       ((20000 * count(*) FILTER (sold) + count(*)) // nullif(2 * count(*), 0)) / 100 AS conversion_pct
FROM lead_facts JOIN recent_assignments USING (phone)
GROUP BY CUBE (city, segment)
HAVING count(*) > 0

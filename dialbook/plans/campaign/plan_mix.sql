-- uses: credited_sales
WITH sold AS (
    SELECT coalesce(regexp_extract(plan, '^(5116|5143)(_F)?$', 1), '') AS family, internet,
           list_sum([internet, voice, tv]) AS units
    FROM credited_sales
)
SELECT count(*) FILTER (family = '5116' AND internet = 1) AS households_5116,
       coalesce(sum(units) FILTER (family = '5116'), 0)::BIGINT AS services_5116,
       count(*) FILTER (family = '5143' AND internet = 1) AS households_5143,
       coalesce(sum(units) FILTER (family = '5143'), 0)::BIGINT AS services_5143,
       count(*) FILTER (family = '' AND internet = 1) AS households_other,
       coalesce(sum(units) FILTER (family = ''), 0)::BIGINT AS services_other,
       count(*) AS sales
FROM sold

-- uses: lead_facts
WITH paths AS (
    SELECT [trim(l, ' ') FOR l IN string_split(upper(disposition), '-') IF trim(l, ' ') <> ''] AS levels
    FROM lead_facts
), nodes AS (
    SELECT levels[:depth] AS path, depth, count(*) AS phones,
           count(*) FILTER (depth = len(levels)) AS ending_here
    FROM (SELECT levels, unnest(range(len(levels) + 1)) AS depth FROM paths WHERE len(levels) > 0)
    GROUP BY ALL
)
SELECT array_to_string(n.path, '-') AS node, n.depth::INT AS depth, n.phones, n.ending_here,
       n.phones / p.phones AS share_of_parent
FROM nodes n JOIN nodes p ON p.depth = n.depth - 1 AND p.path = n.path[:n.depth - 1]

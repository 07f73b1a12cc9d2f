-- Both directions of every link between a lead row's usable values, and each value with itself.
WITH nodes AS (
    SELECT ['p' || n FOR n IN [phone, contact_phone] IF regexp_full_match(n, '[0-9]{10}') AND n <> '0000000000']
           || ['i' || n FOR n IN [national_id] IF n NOT IN ('', '9999999999')] AS linked
    FROM leads
)
SELECT DISTINCT a, unnest(linked) AS b FROM (SELECT unnest(linked) AS a, linked FROM nodes)

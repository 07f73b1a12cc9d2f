-- DuckDB's levenshtein counts bytes, up to four per character, so it only narrows the pairs down.
-- uses: month_sales, cohort_phones
WITH pairs AS MATERIALIZED (
    SELECT DISTINCT s.sale_id, s.national_id AS a, c.phone, c.national_id AS b
    FROM (FROM month_sales ANTI JOIN cohort_phones p USING (phone) ANTI JOIN cohort_phones i USING (national_id)) s
    JOIN cohort_phones c ON levenshtein(s.national_id, c.national_id) BETWEEN 1 AND 4
    WHERE s.national_id NOT IN ('', '9999999999') AND c.national_id NOT IN ('', '9999999999')
)
SELECT DISTINCT sale_id, a AS sale_national_id, phone, b AS lead_national_id
FROM (SELECT *, unnest(range(greatest(length(a), length(b)))) AS same FROM pairs)
WHERE left(a, same) = left(b, same)
  AND (substr(a, same + 2) IN (substr(b, same + 1), substr(b, same + 2)) OR substr(a, same + 1) = substr(b, same + 2))

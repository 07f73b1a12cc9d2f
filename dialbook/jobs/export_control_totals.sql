-- uses: worked_lead_rows
SELECT count(*) AS exported_rows, count(*) FILTER (sale_confirmed = 'SI') AS confirmed_sales,
       count(DISTINCT lead_id) AS distinct_leads, coalesce(sum(attempts), 0)::BIGINT AS attempts,
       count(nullif(notes, '')) AS rows_with_notes
FROM worked_lead_rows

-- uses: cohort_rows, best_calls
WITH dashboard AS (
    SELECT phone FROM best_calls WHERE managed = 1 INTERSECT SELECT phone FROM cohort_rows
), scorecard AS (
    SELECT phone FROM best_calls INTERSECT SELECT contact_phone FROM cohort_rows
)
SELECT phone, 'dashboard' AS counted_by, 'not_a_contact_phone' AS cause
FROM (FROM dashboard EXCEPT FROM scorecard)
UNION ALL
SELECT phone, 'scorecard',
       if(phone IN (SELECT phone FROM cohort_rows), 'best_call_not_managed', 'not_an_assigned_phone')
FROM (FROM scorecard EXCEPT FROM dashboard)

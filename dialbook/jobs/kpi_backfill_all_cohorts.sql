-- uses: cohort_kpis
SELECT *, value - lag(value) OVER (PARTITION BY lead_campaign, metric_id ORDER BY period) AS value_change
FROM cohort_kpis

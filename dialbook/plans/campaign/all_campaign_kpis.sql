-- uses: cohort_kpis
SELECT lead_campaign, metric_id, metric, value FROM cohort_kpis WHERE period = '202607'

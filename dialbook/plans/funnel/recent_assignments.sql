-- Each cohort phone's lead row with the greatest lead_id.
-- uses: cohort_rows
FROM cohort_rows QUALIFY row_number() OVER (PARTITION BY phone ORDER BY lead_id DESC) = 1

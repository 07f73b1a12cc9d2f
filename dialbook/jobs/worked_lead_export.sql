-- uses: worked_lead_rows
SELECT * FROM worked_lead_rows ORDER BY phone

-- uses: scorecard_rows
SELECT * EXCLUDE (place) FROM scorecard_rows ORDER BY place

-- uses: stored_reports
SELECT * FROM stored_reports

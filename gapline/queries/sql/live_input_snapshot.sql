-- uses: reports_with_live_figures as stored_reports, request_input_snapshot
SELECT * FROM request_input_snapshot

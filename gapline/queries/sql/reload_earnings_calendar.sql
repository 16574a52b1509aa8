-- uses: landed_reports
SELECT * EXCLUDE (response_id) FROM landed_reports SEMI JOIN symbols USING (symbol)

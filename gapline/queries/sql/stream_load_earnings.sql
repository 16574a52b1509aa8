-- uses: landed_reports
SELECT * EXCLUDE (time, updated_from_date, fiscal_date_ending) FROM landed_reports

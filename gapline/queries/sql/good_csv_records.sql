-- uses: csv_records, quarantine_csv_lines
SELECT * FROM csv_records ANTI JOIN quarantine_csv_lines USING (file_id, line_no)

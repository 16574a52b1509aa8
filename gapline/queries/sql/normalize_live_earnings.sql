-- uses: typed_live_reports
SELECT * EXCLUDE (fetched_on) FROM typed_live_reports WHERE date BETWEEN fetched_on - 450 AND fetched_on + 5

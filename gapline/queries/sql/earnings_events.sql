-- uses: numbered_bars, reports
SELECT * FROM numbered_bars JOIN reports USING (symbol, date) WHERE eps IS NOT NULL

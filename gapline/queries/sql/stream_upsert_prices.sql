-- uses: newest_deliveries
SELECT * FROM newest_deliveries

-- uses: newest_snapshot
SELECT * FROM newest_snapshot

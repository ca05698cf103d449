-- uses: lake_readings
SELECT folder_date, feed, count(DISTINCT equipment_id) AS machine_count, count(*) AS reading_count
FROM lake_readings
GROUP BY ALL

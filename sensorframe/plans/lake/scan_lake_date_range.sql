-- uses: lake_readings
SELECT
    folder_date,
    feed,
    equipment_id,
    count(*) AS reading_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM lake_readings
WHERE folder_date BETWEEN '2026-03-02' AND '2026-03-03'
GROUP BY ALL

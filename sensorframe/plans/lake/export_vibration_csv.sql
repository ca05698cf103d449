-- uses: vibration_rows
SELECT
    event_time::DATE AS partition_date,
    date_trunc('second', event_time) AS event_time,
    nullif(equipment_id, '') AS equipment_id,
    vibration_hz
FROM vibration_rows
WHERE event_time IS NOT NULL

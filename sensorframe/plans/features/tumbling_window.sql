-- uses: vibration_rows
SELECT
    equipment_id,
    event_time,
    vibration_hz,
    date_trunc('hour', event_time) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end
FROM vibration_rows
WHERE event_time IS NOT NULL

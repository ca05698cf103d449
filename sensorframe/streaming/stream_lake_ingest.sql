-- uses: lake_readings
SELECT
    feed,
    equipment_id,
    date_trunc('hour', event_time) AS window_start,
    count(*) AS reading_count,
    avg(coalesce(engine_temp, vibration_hz)) AS avg_value
FROM lake_readings
GROUP BY ALL

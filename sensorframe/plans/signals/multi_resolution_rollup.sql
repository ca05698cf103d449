-- uses: vibration_readings
SELECT
    resolution,
    equipment_id,
    date_trunc(resolution, event_time) AS bucket_start,
    count(*) AS value_count,
    avg(vibration_hz) AS avg_vib,
    min(vibration_hz) AS min_vib,
    max(vibration_hz) AS max_vib,
    first(vibration_hz ORDER BY event_time, vibration_hz DESC) AS first_vib,
    last(vibration_hz ORDER BY event_time, vibration_hz) AS last_vib
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM vibration_readings)
GROUP BY ALL

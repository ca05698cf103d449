-- uses: vibration_readings
SELECT
    equipment_id,
    start AS window_start,
    start + INTERVAL 1 HOUR AS window_end,
    count(*) AS value_count,
    avg(vibration_hz) AS avg_vib,
    max(vibration_hz) AS max_vib,
    stddev_samp(vibration_hz) AS stddev_vib
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS start
    FROM vibration_readings
)
GROUP BY equipment_id, start

-- uses: vibration_readings
SELECT equipment_id, event_time, vibration_hz, abs(vibration_hz - mean) / deviation AS z_score, count(*) AS copies
FROM vibration_readings
JOIN (
    SELECT equipment_id, avg(vibration_hz) AS mean, stddev_samp(vibration_hz) AS deviation
    FROM vibration_readings
    GROUP BY equipment_id
) USING (equipment_id)
WHERE deviation >= 1e-9 AND z_score > 2.0
GROUP BY ALL

-- uses: vibration_readings, hourly_vibrations
SELECT
    equipment_id,
    window_start,
    count(*) AS value_count,
    sqrt(avg(vibration_hz ** 2)) AS rms,
    max(abs(vibration_hz)) AS peak,
    max(vibration_hz) - min(vibration_hz) AS peak_to_peak,
    peak / nullif(rms, 0) AS crest_factor,
    CASE
        WHEN peak_to_peak > 0 THEN avg((vibration_hz - avg_vib) ** 4) / avg((vibration_hz - avg_vib) ** 2) ** 2
    END AS kurtosis
FROM vibration_readings
JOIN hourly_vibrations USING (equipment_id, window_start)
GROUP BY equipment_id, window_start

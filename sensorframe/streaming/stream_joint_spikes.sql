-- uses: readings
SELECT DISTINCT
    equipment_id,
    hot.event_time AS temp_time,
    shaking.event_time AS vibration_time,
    (epoch_us(shaking.event_time) - epoch_us(hot.event_time)) / 1e6 AS offset_seconds
FROM readings AS hot
JOIN readings AS shaking USING (equipment_id)
WHERE hot.engine_temp >= 170 AND shaking.vibration_hz >= 100 AND abs(offset_seconds) <= 60

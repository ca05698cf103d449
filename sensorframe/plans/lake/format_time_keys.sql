-- uses: readings
SELECT DISTINCT
    equipment_id,
    event_time,
    strftime(event_time, '%Y-%m-%d') AS date_key,
    strftime(event_time, '%H00') AS hour_label,
    strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS iso_text,
    'date=' || date_key || '/' || equipment_id || '_vibration_' || hour_label || '.csv' AS lake_path
FROM readings
WHERE feed = 'vibration'

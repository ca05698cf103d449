-- uses: readings
SELECT DISTINCT equipment_id, event_time, vibration_hz FROM readings WHERE feed = 'vibration'

-- uses: csv_lines
SELECT event_time AS timestamp, equipment_id, raw AS vibration_hz, folder_date
FROM csv_lines
WHERE is_current AND is_good

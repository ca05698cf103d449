-- uses: csv_lines
SELECT folder_date, event_time, equipment_id, vibration_hz FROM csv_lines WHERE is_current AND is_good

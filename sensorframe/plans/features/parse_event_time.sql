-- uses: log_rows
SELECT equipment_id, timestamp_text, event_time FROM log_rows

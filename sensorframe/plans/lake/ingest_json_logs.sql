-- uses: json_lines
SELECT folder_date, event_time, equipment_id, firmware, protocol, engine_temp, hydraulic_psi, rpm
FROM json_lines
WHERE is_current AND is_good

-- uses: log_rows
SELECT event_time, equipment_id, engine_temp, hydraulic_psi, rpm FROM log_rows

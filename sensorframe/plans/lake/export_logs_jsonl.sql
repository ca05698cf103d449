-- uses: log_rows
SELECT
    event_time::DATE AS partition_date,
    strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_text,
    equipment_id,
    firmware,
    protocol,
    engine_temp AS engine_temp_c,
    hydraulic_psi,
    rpm
FROM log_rows
WHERE event_time IS NOT NULL

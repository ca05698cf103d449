-- uses: scan_json_logs
SELECT
    timestamp,
    equipment_id,
    metadata,
    metrics.engine_temp_c AS engine_temp,
    metrics.hydraulic_psi,
    metrics.rpm,
    folder_date
FROM scan_json_logs

-- uses: export_logs_jsonl
SELECT
    timestamp_text AS timestamp,
    equipment_id,
    struct_pack(firmware, protocol) AS metadata,
    struct_pack(engine_temp_c, hydraulic_psi, rpm) AS metrics,
    partition_date AS folder_date
FROM export_logs_jsonl

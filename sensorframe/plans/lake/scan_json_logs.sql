-- uses: json_lines
SELECT
    event_time AS timestamp,
    equipment_id,
    CASE WHEN part_types[1] = 'OBJECT' THEN struct_pack(firmware, protocol) END AS metadata,
    CASE WHEN part_types[2] = 'OBJECT' THEN {engine_temp_c: raw[1], hydraulic_psi: raw[2], rpm: raw[3]} END AS metrics,
    folder_date
FROM json_lines
WHERE is_current AND is_good

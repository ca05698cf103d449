-- uses: json_lines
WITH objects AS MATERIALIZED (
    SELECT row_number() OVER () AS line_number, folder_date, object
    FROM json_lines
    WHERE is_current AND object IS NOT NULL
),
members AS (
    SELECT line_number, folder_date, member.key, member.type, member.value
    FROM objects, json_each(object) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY line_number, member.key)
),
paths AS (
    SELECT line_number, folder_date, key AS field_path, type FROM members
    UNION ALL
    SELECT line_number, folder_date, members.key || '.' || child.key, child.type
    FROM members, json_each(members.value) AS child
    WHERE members.type = 'OBJECT'
    QUALIFY child.id = max(child.id) OVER (PARTITION BY line_number, members.key, child.key)
)
SELECT
    folder_date,
    field_path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(DISTINCT line_number) AS line_count,
    field_path IN (
        'timestamp', 'equipment_id', 'metadata', 'metrics', 'metadata.firmware', 'metadata.protocol',
        'metrics.engine_temp_c', 'metrics.hydraulic_psi', 'metrics.rpm'
    ) AS is_declared
FROM paths
GROUP BY ALL

-- Each line of a JSON file with its fields and whether it is good.
-- uses: delivered_lines
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM delivered_lines
    WHERE feed = 'log'
),
fields AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(
                object ->> '$.timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)'
            )
            THEN try_cast(object ->> '$.timestamp' AS TIMESTAMPTZ)
        END AS event_time,
        object ->> '$.equipment_id' AS equipment_id,
        object ->> '$.metadata.firmware' AS firmware,
        object ->> '$.metadata.protocol' AS protocol,
        try_cast(object ->> ['$.metrics.engine_temp_c', '$.metrics.hydraulic_psi', '$.metrics.rpm'] AS DOUBLE[]) AS raw,
        json_type(object, ['$.metrics.engine_temp_c', '$.metrics.hydraulic_psi', '$.metrics.rpm']) AS value_types,
        json_type(object, ['$.metadata', '$.metrics']) AS part_types
    FROM objects
)
SELECT
    *,
    CASE WHEN isfinite(raw[1]) THEN raw[1] END AS engine_temp,
    CASE WHEN isfinite(raw[2]) THEN raw[2] END AS hydraulic_psi,
    CASE WHEN isfinite(raw[3]) THEN raw[3] END AS rpm,
    event_time IS NOT NULL AND equipment_id IS NOT NULL
        AND list_has_all(['OBJECT', 'NULL'], part_types)
        AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], value_types) AS is_good
FROM fields

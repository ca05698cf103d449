-- Each line of a CSV file other than a header, with its fields and whether it is good.
-- uses: delivered_lines
WITH split AS (
    SELECT
        *,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM delivered_lines
    WHERE feed = 'vibration' AND line <> 'timestamp,equipment_id,vibration_hz'
),
typed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(
                fields[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)'
            )
            THEN try_cast(fields[1] AS TIMESTAMPTZ)
        END AS event_time,
        fields[2] AS equipment_id,
        try_cast(fields[3] AS DOUBLE) AS raw
    FROM split
)
SELECT
    *,
    CASE WHEN isfinite(raw) THEN raw END AS vibration_hz,
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){3}')
        AND event_time IS NOT NULL AND equipment_id IS NOT NULL
        AND (fields[3] IS NULL OR raw IS NOT NULL) AS is_good
FROM typed

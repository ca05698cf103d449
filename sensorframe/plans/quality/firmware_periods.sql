-- uses: readings
WITH instants AS (
    SELECT equipment_id, event_time, max(firmware) AS firmware FROM readings WHERE firmware IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY equipment_id ORDER BY event_time)
            - row_number() OVER (PARTITION BY equipment_id, firmware ORDER BY event_time) AS run
    FROM instants
)
SELECT
    equipment_id,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY equipment_id ORDER BY min(event_time)) AS valid_to,
    max(event_time) AS last_seen,
    firmware,
    count(*) AS instant_count
FROM numbered
GROUP BY equipment_id, firmware, run

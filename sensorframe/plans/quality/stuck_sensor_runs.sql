-- uses: measure_rows
WITH instants AS (
    SELECT equipment_id, measure, event_time, max(value) AS stuck_value
    FROM measure_rows
    WHERE event_time IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY equipment_id, measure ORDER BY event_time)
            - row_number() OVER (PARTITION BY equipment_id, measure, stuck_value ORDER BY event_time) AS run
    FROM instants
)
SELECT
    equipment_id,
    measure,
    min(event_time) AS run_start,
    max(event_time) AS run_end,
    count(*) AS instant_count,
    stuck_value
FROM numbered
GROUP BY equipment_id, measure, stuck_value, run
HAVING count(*) >= 10

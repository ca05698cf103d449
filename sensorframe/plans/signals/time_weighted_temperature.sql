-- uses: log_instants
WITH holds AS (
    SELECT *, least(lead(event_time) OVER in_order, event_time + INTERVAL 600 SECOND) AS until
    FROM log_instants
    WHERE engine_temp IS NOT NULL
    WINDOW in_order AS (PARTITION BY equipment_id ORDER BY event_time)
),
parts AS (
    SELECT
        *,
        epoch_us(least(until, window_start + INTERVAL 1 HOUR)) - epoch_us(greatest(event_time, window_start)) AS micros
    FROM (SELECT *, date_trunc('hour', event_time) + to_hours(unnest([0, 1])) AS window_start FROM holds)
)
SELECT
    equipment_id,
    window_start,
    sum(micros) / 1e6 AS covered_seconds,
    sum(engine_temp * micros) / sum(micros) AS weighted_temp
FROM parts
WHERE micros > 0
GROUP BY ALL

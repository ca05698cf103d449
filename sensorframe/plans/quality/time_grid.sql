WITH steps AS (SELECT equipment_id, unnest([60, 10]) AS step_seconds FROM equipment),
ticks AS (SELECT *, unnest(range(86400 // step_seconds)) AS tick_index FROM steps)
SELECT *, TIMESTAMPTZ '2026-03-02T00:00:00Z' + to_seconds(tick_index * step_seconds) AS tick_time FROM ticks

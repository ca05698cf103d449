-- uses: readings
SELECT equipment_id, event_time, arrived_at, engine_temp, hydraulic_psi, rpm, count(*) OVER instant AS copies
FROM readings
WHERE feed = 'log'
WINDOW instant AS (PARTITION BY equipment_id, event_time)
QUALIFY 1 = row_number() OVER (
    instant ORDER BY arrived_at DESC, engine_temp DESC NULLS LAST, hydraulic_psi DESC NULLS LAST, rpm DESC NULLS LAST
)

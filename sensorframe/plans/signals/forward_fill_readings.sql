-- uses: log_instants
WITH filled AS (
    SELECT
        equipment_id,
        event_time,
        list_count([engine_temp, hydraulic_psi, rpm]) AS own_count,
        last_value(COLUMNS(['engine_temp', 'hydraulic_psi', 'rpm']) IGNORE NULLS) OVER so_far
    FROM log_instants
    WINDOW so_far AS (PARTITION BY equipment_id ORDER BY event_time)
)
SELECT * EXCLUDE (own_count), (list_count([engine_temp, hydraulic_psi, rpm]) - own_count)::INT AS filled_count
FROM filled

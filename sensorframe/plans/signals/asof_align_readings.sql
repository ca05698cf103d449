-- uses: readings, log_instants
WITH matched AS (
    SELECT vibration.*, engine.event_time AS log_time, engine_temp, hydraulic_psi, rpm
    FROM (
        SELECT equipment_id, event_time, avg(vibration_hz) AS vibration_hz
        FROM readings
        WHERE feed = 'vibration'
        GROUP BY ALL
    ) AS vibration
    ASOF LEFT JOIN log_instants AS engine
        ON engine.equipment_id = vibration.equipment_id AND engine.event_time <= vibration.event_time
)
SELECT
    equipment_id,
    event_time,
    vibration_hz,
    if(log_time >= event_time - INTERVAL 300 SECOND, COLUMNS(['log_time', 'engine_temp', 'hydraulic_psi', 'rpm']), NULL)
FROM matched

SELECT
    equipment_id,
    arrived_at AS last_heard,
    arrived_at + INTERVAL 3 HOUR AS alert_at,
    lead(arrived_at) OVER (PARTITION BY equipment_id ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT equipment_id, arrived_at FROM sensor_log WHERE equipment_id IS NOT NULL)
QUALIFY coalesce(resumed_at, max(arrived_at) OVER ()) > alert_at

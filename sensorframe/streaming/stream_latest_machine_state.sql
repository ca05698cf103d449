-- uses: measure_rows
SELECT equipment_id, measure, value AS latest_value, event_time, arrived_at
FROM measure_rows
WHERE event_time IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY equipment_id, measure ORDER BY event_time DESC, arrived_at DESC, value DESC) = 1

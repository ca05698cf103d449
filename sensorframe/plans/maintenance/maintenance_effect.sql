-- uses: vibration_readings
SELECT
    order_id,
    orders.equipment_id,
    count(*) FILTER (event_time < started_at) AS before_count,
    count(*) FILTER (event_time >= ended_at) AS after_count,
    median(vibration_hz) FILTER (event_time < started_at) AS before_median,
    median(vibration_hz) FILTER (event_time >= ended_at) AS after_median
FROM maintenance_orders AS orders
LEFT JOIN vibration_readings
    ON vibration_readings.equipment_id = orders.equipment_id
    AND event_time >= started_at - INTERVAL 6 HOUR
    AND event_time < ended_at + INTERVAL 6 HOUR
WHERE orders.equipment_id IS NOT NULL AND ended_at >= started_at
GROUP BY order_id, orders.equipment_id

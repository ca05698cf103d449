-- uses: breakdowns, equipment_features
SELECT
    order_id,
    breakdowns.equipment_id,
    started_at,
    count(window_end) AS warning_hours,
    min(window_end) AS first_warning,
    (epoch_us(started_at) - epoch_us(first_warning)) / 3600e6 AS lead_hours
FROM breakdowns
LEFT JOIN equipment_features AS hours
    ON hours.equipment_id = breakdowns.equipment_id
    AND is_temp_anomaly
    AND window_end <= started_at
    AND window_end > started_at - INTERVAL 24 HOUR
GROUP BY order_id, breakdowns.equipment_id, started_at

-- uses: hourly_values
WITH pairs AS (
    SELECT
        *,
        lead(avg_value) OVER in_order AS next_value,
        date_diff('hour', window_start, lead(window_start) OVER in_order) AS hours
    FROM hourly_values
    WINDOW in_order AS (PARTITION BY equipment_id, measure ORDER BY window_start)
)
SELECT equipment_id, measure, window_start, avg_value, false AS is_interpolated FROM hourly_values
UNION ALL
SELECT equipment_id, measure, window_start + to_hours(step), avg_value + (next_value - avg_value) * step / hours, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM pairs WHERE hours BETWEEN 2 AND 6)

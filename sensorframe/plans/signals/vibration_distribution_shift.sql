-- uses: vibration_readings
WITH both_days AS (
    SELECT equipment_id, event_time::DATE AS event_date, vibration_hz, true AS is_today FROM vibration_readings
    UNION ALL
    SELECT equipment_id, event_time::DATE + 1, vibration_hz, false FROM vibration_readings
),
shares AS (
    SELECT
        equipment_id,
        event_date,
        (sum(is_today::INT) OVER whole)::BIGINT AS value_count,
        count(*) OVER whole - value_count AS previous_count,
        sum(is_today::INT) OVER up_to / value_count - sum(1 - is_today::INT) OVER up_to / previous_count AS difference
    FROM both_days
    WINDOW whole AS (PARTITION BY equipment_id, event_date), up_to AS (whole ORDER BY vibration_hz)
)
SELECT equipment_id, event_date, value_count, previous_count, max(abs(difference)) AS ks_distance
FROM shares
WHERE value_count > 0 AND previous_count > 0
GROUP BY ALL

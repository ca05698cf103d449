-- uses: readings
SELECT
    equipment_id,
    window_start,
    count(*) FILTER (NOT is_late) AS on_time_rows,
    count(*) FILTER (is_late) AS late_rows,
    avg(vibration_hz) FILTER (NOT is_late) AS avg_vib
FROM (SELECT *, arrived_at > window_start + INTERVAL 3 HOUR AS is_late FROM readings WHERE feed = 'vibration')
GROUP BY equipment_id, window_start

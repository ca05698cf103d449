-- uses: hourly_means
WITH grid AS (
    SELECT equipment_id, TIMESTAMPTZ '2026-02-25T00:00:00Z' + to_hours(unnest(range(168))) AS window_start
    FROM equipment
),
recent AS (
    SELECT grid.*, avg_temp, avg_vib, date_diff('hour', means.window_start, grid.window_start)::INT AS age
    FROM grid
    LEFT JOIN hourly_means AS means
        ON means.equipment_id = grid.equipment_id
        AND means.window_start BETWEEN grid.window_start - INTERVAL 6 HOUR AND grid.window_start
)
SELECT
    equipment_id,
    window_start,
    arg_min(recent.avg_temp, age) AS avg_temp,
    min(age) FILTER (recent.avg_temp IS NOT NULL) AS temp_age_hours,
    arg_min(recent.avg_vib, age) AS avg_vib,
    min(age) FILTER (recent.avg_vib IS NOT NULL) AS vib_age_hours
FROM recent
GROUP BY equipment_id, window_start

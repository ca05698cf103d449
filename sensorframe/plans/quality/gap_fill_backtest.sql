-- uses: hourly_temperatures
WITH estimates AS (
    SELECT
        hidden.equipment_id,
        hidden.avg_temp AS actual,
        earlier.avg_temp AS carried,
        epoch(hidden.window_start) - epoch(earlier.window_start) AS since,
        epoch(later.window_start) - epoch(hidden.window_start) AS until,
        (earlier.avg_temp * until + later.avg_temp * since) / (since + until) AS interpolated
    FROM hourly_temperatures AS hidden
    ASOF JOIN hourly_temperatures AS earlier
        ON earlier.equipment_id = hidden.equipment_id AND earlier.window_start < hidden.window_start
    ASOF JOIN hourly_temperatures AS later
        ON later.equipment_id = hidden.equipment_id AND later.window_start > hidden.window_start
)
SELECT
    equipment_id,
    count(*) AS test_hours,
    if(avg(abs(carried - actual)) < 1e-9, 0, avg(abs(carried - actual))) AS carry_error,
    if(avg(abs(interpolated - actual)) < 1e-9, 0, avg(abs(interpolated - actual))) AS linear_error
FROM estimates
WHERE greatest(since, until) <= 6 * 3600
GROUP BY equipment_id

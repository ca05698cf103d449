-- uses: hourly_temperatures
SELECT
    equipment_id,
    window_start,
    avg_temp,
    list_reduce(so_far, lambda smoothed, value: 0.2 * value + 0.8 * smoothed) AS smoothed_temp,
    centre_temp,
    CASE WHEN deviation >= 1e-9 THEN abs(smoothed_temp - centre_temp) > deviation END AS is_alarm
FROM (
    SELECT
        *,
        list(avg_temp) OVER (machine ORDER BY window_start) AS so_far,
        avg(avg_temp) OVER machine AS centre_temp,
        stddev_samp(avg_temp) OVER machine AS deviation
    FROM hourly_temperatures
    WINDOW machine AS (PARTITION BY equipment_id)
)

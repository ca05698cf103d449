-- uses: hourly_values
SELECT
    earlier.equipment_id,
    earlier.measure AS lead_measure,
    later.measure AS follow_measure,
    lag_hours,
    count(*) AS pair_count,
    CASE
        WHEN least(stddev_samp(earlier.avg_value), stddev_samp(later.avg_value)) >= 1e-9
        THEN corr(earlier.avg_value, later.avg_value)
    END AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_hours FROM hourly_values) AS earlier
JOIN hourly_values AS later
    ON later.equipment_id = earlier.equipment_id
    AND later.window_start = earlier.window_start + to_hours(lag_hours)
    AND later.measure <> earlier.measure
GROUP BY ALL
HAVING count(*) >= 6

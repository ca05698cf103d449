-- uses: hourly_temperatures
SELECT
    own.equipment_id,
    own.window_start,
    own.avg_temp,
    count(recent.avg_temp) AS baseline_hours,
    avg(recent.avg_temp) AS baseline_mean,
    CASE
        WHEN baseline_hours >= 6 AND stddev_samp(recent.avg_temp) >= 1e-9
        THEN abs(own.avg_temp - baseline_mean) / stddev_samp(recent.avg_temp)
    END AS z_score,
    z_score > 2.0 AS is_anomaly
FROM hourly_temperatures AS own
LEFT JOIN hourly_temperatures AS recent
    ON recent.equipment_id = own.equipment_id
    AND recent.window_start BETWEEN own.window_start - INTERVAL 24 HOUR AND own.window_start - INTERVAL 1 HOUR
GROUP BY own.equipment_id, own.window_start, own.avg_temp

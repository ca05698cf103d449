-- uses: forward_fill
SELECT
    *,
    avg(avg_value) OVER history AS machine_mean,
    if(stddev_samp(avg_value) OVER history < 1e-9, 0, stddev_samp(avg_value) OVER history) AS machine_stddev,
    abs(avg_value - machine_mean) / nullif(machine_stddev, 0) AS z_score,
    z_score > 2.0 AS is_anomaly
FROM (
    SELECT
        equipment_id,
        window_start,
        unnest(['temp', 'psi', 'rpm', 'vib']) AS measure,
        unnest([avg_temp, avg_psi, avg_rpm, avg_vib]) AS avg_value
    FROM forward_fill
)
WINDOW history AS (PARTITION BY equipment_id, measure)

-- uses: forward_fill
SELECT
    equipment_id,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    avg_temp,
    avg_psi,
    avg_rpm,
    avg_vib,
    CASE
        WHEN stddev_samp(avg_temp) OVER machine >= 1e-9
        THEN abs(avg_temp - avg(avg_temp) OVER machine) / stddev_samp(avg_temp) OVER machine
    END AS z_score_temp,
    z_score_temp > 2.0 AS is_temp_anomaly
FROM forward_fill
WINDOW machine AS (PARTITION BY equipment_id)

-- uses: lake_readings
WITH means AS (
    SELECT
        equipment_id,
        date_trunc('hour', event_time) AS window_start,
        avg(engine_temp) AS avg_temp,
        avg(hydraulic_psi) AS avg_psi,
        avg(rpm) AS avg_rpm,
        avg(vibration_hz) AS avg_vib
    FROM lake_readings
    GROUP BY ALL
),
filled AS (
    SELECT
        equipment_id,
        window_start,
        window_start + INTERVAL 1 HOUR AS window_end,
        last_value(COLUMNS('avg_.*') IGNORE NULLS) OVER (PARTITION BY equipment_id ORDER BY window_start)
    FROM means
)
SELECT
    *,
    CASE
        WHEN stddev_samp(avg_temp) OVER machine >= 1e-9
        THEN abs(avg_temp - avg(avg_temp) OVER machine) / stddev_samp(avg_temp) OVER machine
    END AS z_score_temp,
    z_score_temp > 2.0 AS is_temp_anomaly
FROM filled
WINDOW machine AS (PARTITION BY equipment_id)

-- uses: equipment_features
SELECT
    * EXCLUDE (is_temp_anomaly),
    CASE
        WHEN stddev_samp(avg_vib) OVER machine >= 1e-9
        THEN abs(avg_vib - avg(avg_vib) OVER machine) / stddev_samp(avg_vib) OVER machine
    END AS z_score_vib,
    is_temp_anomaly,
    z_score_vib > 2.0 AS is_vib_anomaly
FROM equipment_features
WINDOW machine AS (PARTITION BY equipment_id)

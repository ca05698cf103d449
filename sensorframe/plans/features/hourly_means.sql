-- The unfilled means of each machine and hour seen in either feed.
-- uses: readings
SELECT
    equipment_id,
    window_start,
    avg(engine_temp) AS avg_temp,
    avg(hydraulic_psi) AS avg_psi,
    avg(rpm) AS avg_rpm,
    avg(vibration_hz) AS avg_vib
FROM readings
GROUP BY ALL

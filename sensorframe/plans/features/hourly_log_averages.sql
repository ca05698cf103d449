-- uses: log_rows
SELECT
    equipment_id,
    date_trunc('hour', event_time) AS window_start,
    avg(engine_temp) AS avg_temp,
    avg(hydraulic_psi) AS avg_psi,
    avg(rpm) AS avg_rpm
FROM log_rows
WHERE event_time IS NOT NULL
GROUP BY ALL

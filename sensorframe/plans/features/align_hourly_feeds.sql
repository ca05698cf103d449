-- uses: feed_rows
SELECT
    equipment_id,
    date_trunc('hour', event_time) AS window_start,
    if(min(feed) = max(feed), min(feed), 'both') AS seen_in,
    count(*) FILTER (feed = 'log') AS log_rows,
    count(*) FILTER (feed = 'vibration') AS vibration_rows,
    avg(engine_temp) AS avg_temp,
    avg(hydraulic_psi) AS avg_psi,
    avg(rpm) AS avg_rpm,
    avg(vibration_hz) AS avg_vib
FROM feed_rows
WHERE event_time IS NOT NULL
GROUP BY equipment_id, window_start, CASE WHEN equipment_id IS NULL THEN feed END

-- uses: readings
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 900 SECOND AS opens
    FROM readings
    WHERE rpm > 0
    WINDOW in_order AS (PARTITION BY equipment_id ORDER BY event_time)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY equipment_id ORDER BY event_time) AS run FROM marked)
SELECT
    equipment_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_seconds,
    count(*) AS reading_count,
    avg(rpm) AS avg_rpm,
    max(engine_temp) AS max_temp
FROM numbered
GROUP BY equipment_id, run

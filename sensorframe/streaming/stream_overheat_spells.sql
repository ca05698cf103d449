-- uses: temperature_readings
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 600 SECOND AS opens
    FROM temperature_readings
    WHERE engine_temp > 90
    WINDOW in_order AS (PARTITION BY equipment_id ORDER BY event_time)
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY equipment_id ORDER BY event_time) AS run FROM marked)
SELECT
    equipment_id,
    min(event_time) AS spell_start,
    max(event_time) AS spell_end,
    count(*) AS hot_readings,
    max(engine_temp) AS peak_temp
FROM numbered
GROUP BY equipment_id, run
HAVING spell_end >= spell_start + INTERVAL 900 SECOND

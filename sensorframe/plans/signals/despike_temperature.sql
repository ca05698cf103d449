-- uses: temperature_readings
SELECT
    *,
    median(engine_temp) OVER nearby AS local_median,
    abs(engine_temp - local_median) > abs(local_median) / 2 AS is_spike,
    if(is_spike, local_median, engine_temp) AS clean_temp
FROM (SELECT equipment_id, event_time, max(engine_temp) AS engine_temp FROM temperature_readings GROUP BY ALL)
WINDOW nearby AS (
    PARTITION BY equipment_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 15 MINUTE FOLLOWING
)

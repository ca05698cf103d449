-- uses: temperature_readings
WITH scored AS (
    SELECT
        *,
        count(*) OVER baseline AS baseline_count,
        stddev_samp(engine_temp) OVER baseline AS deviation,
        abs(engine_temp - avg(engine_temp) OVER baseline) / deviation AS z_score
    FROM temperature_readings
    WINDOW baseline AS (
        PARTITION BY equipment_id ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT equipment_id, event_time, arrived_at, engine_temp, baseline_count, max(z_score) AS z_score
FROM scored
WHERE baseline_count >= 30 AND deviation >= 1e-9 AND scored.z_score > 2.0
GROUP BY ALL

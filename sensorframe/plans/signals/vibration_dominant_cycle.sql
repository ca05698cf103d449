-- uses: vibration_readings
WITH instants AS (
    SELECT
        equipment_id,
        window_start,
        2 * pi() * (epoch_us(event_time) - epoch_us(window_start)) / 3600e6 AS angle,
        avg(vibration_hz) - avg(avg(vibration_hz)) OVER (PARTITION BY equipment_id, window_start) AS swing
    FROM vibration_readings
    GROUP BY equipment_id, window_start, event_time
),
spectra AS (
    SELECT
        equipment_id,
        window_start,
        cycles,
        count(*) AS instant_count,
        2 / count(*) * sqrt(sum(swing * cos(cycles * angle)) ** 2 + sum(swing * sin(cycles * angle)) ** 2) AS amplitude
    FROM (SELECT *, unnest(range(1, 31)) AS cycles FROM instants)
    GROUP BY equipment_id, window_start, cycles
    HAVING count(*) >= 30 AND max(swing) - min(swing) > 1e-9
    QUALIFY amplitude >= max(amplitude) OVER (PARTITION BY equipment_id, window_start) - 1e-9
)
SELECT equipment_id, window_start, instant_count, min(cycles)::INT AS cycles_per_hour, max(amplitude) AS amplitude
FROM spectra
GROUP BY ALL

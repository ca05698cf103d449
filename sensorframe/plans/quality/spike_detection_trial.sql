-- uses: vibration_readings
WITH healthy AS (
    SELECT equipment_id, floor(epoch(event_time) / 10) % 47 = 0 AS is_planted, max(vibration_hz) AS base_hz
    FROM vibration_readings
    GROUP BY equipment_id, event_time
    HAVING base_hz BETWEEN 40 AND 60
),
series AS (
    SELECT *, if(is_planted, base_hz * spike_percent / 100, base_hz) AS value
    FROM (SELECT *, unnest([120, 150, 200]) AS spike_percent FROM healthy)
),
judged AS (
    SELECT
        *,
        stddev_samp(value) OVER whole >= 1e-9
            AND abs(value - avg(value) OVER whole) > 2.0 * stddev_samp(value) OVER whole AS is_flagged
    FROM series
    WINDOW whole AS (PARTITION BY equipment_id, spike_percent)
)
SELECT
    equipment_id,
    spike_percent,
    count(*) AS value_count,
    count(*) FILTER (is_planted) AS planted,
    count(*) FILTER (is_planted AND is_flagged) AS caught,
    count(*) FILTER (NOT is_planted AND is_flagged) AS false_alarms
FROM judged
GROUP BY equipment_id, spike_percent

-- One row per feed row with a machine and measure of that feed. The time and the value may be null.
-- uses: feed_rows
SELECT
    equipment_id,
    event_time,
    folder_date,
    arrived_at,
    unnest(if(feed = 'log', ['temp', 'psi', 'rpm'], ['vib'])) AS measure,
    unnest(if(feed = 'log', [engine_temp, hydraulic_psi, rpm], [vibration_hz])) AS value
FROM feed_rows
WHERE equipment_id IS NOT NULL

-- The rows of both feeds that have a machine and a valid time, with their hour.
-- uses: feed_rows
SELECT *, date_trunc('hour', event_time) AS window_start
FROM feed_rows
WHERE equipment_id IS NOT NULL AND event_time IS NOT NULL

-- The readings that hold a temperature.
-- uses: readings
SELECT equipment_id, event_time, window_start, arrived_at, engine_temp FROM readings WHERE engine_temp IS NOT NULL

-- The readings that hold a vibration.
-- uses: readings
SELECT equipment_id, event_time, window_start, arrived_at, vibration_hz FROM readings WHERE vibration_hz IS NOT NULL

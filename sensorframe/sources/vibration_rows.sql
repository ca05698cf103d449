-- Every row of the vibration feed, typed: non-finite values are null.
SELECT
    timestamp AS event_time,
    equipment_id,
    CASE WHEN isfinite(vibration_hz) THEN vibration_hz END AS vibration_hz,
    folder_date,
    arrived_at
FROM vibration_feed

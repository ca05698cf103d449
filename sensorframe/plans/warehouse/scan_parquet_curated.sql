-- uses: equipment_features
SELECT
    equipment_id,
    {'start': window_start, 'end': window_end} AS time_window,
    * EXCLUDE (equipment_id, window_start, window_end)
FROM equipment_features

-- uses: tumbling_window
SELECT equipment_id, window_start, avg(vibration_hz) AS avg_vib FROM tumbling_window GROUP BY ALL

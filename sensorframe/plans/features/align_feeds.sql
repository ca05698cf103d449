-- uses: hourly_log_averages, hourly_vibration_average
SELECT * FROM hourly_log_averages FULL JOIN hourly_vibration_average USING (equipment_id, window_start)

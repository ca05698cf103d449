-- The mean of each machine and hour that has a temperature.
-- uses: hourly_means
SELECT equipment_id, window_start, avg_temp FROM hourly_means WHERE avg_temp IS NOT NULL

-- The mean of each machine and hour that has a vibration.
-- uses: hourly_means
SELECT equipment_id, window_start, avg_vib FROM hourly_means WHERE avg_vib IS NOT NULL

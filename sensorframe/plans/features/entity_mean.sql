-- uses: forward_fill
SELECT equipment_id, window_start, avg_temp, avg(avg_temp) OVER (PARTITION BY equipment_id) AS avg_temp_mean
FROM forward_fill

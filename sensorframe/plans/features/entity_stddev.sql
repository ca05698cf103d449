-- uses: forward_fill
SELECT
    equipment_id,
    window_start,
    avg_temp,
    if(stddev_samp(avg_temp) OVER machine < 1e-9, 0, stddev_samp(avg_temp) OVER machine) AS avg_temp_stddev
FROM forward_fill
WINDOW machine AS (PARTITION BY equipment_id)

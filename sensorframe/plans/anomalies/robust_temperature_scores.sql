-- uses: hourly_temperatures
WITH machines AS (
    SELECT equipment_id, median(avg_temp) AS median_temp, if(mad(avg_temp) < 1e-9, 0, mad(avg_temp)) AS mad_temp
    FROM hourly_temperatures
    GROUP BY equipment_id
),
scored AS (
    SELECT *, 0.6745 * abs(avg_temp - median_temp) / nullif(mad_temp, 0) AS score
    FROM hourly_temperatures
    JOIN machines USING (equipment_id)
)
SELECT * EXCLUDE (score), if(score < 1e-9, 0, score) AS robust_score, score > 3.5 AS is_anomaly FROM scored

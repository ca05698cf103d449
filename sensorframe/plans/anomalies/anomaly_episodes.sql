-- uses: equipment_features
SELECT
    equipment_id,
    min(window_start) AS episode_start,
    max(window_end) AS episode_end,
    count(*) AS hour_count,
    max(z_score_temp) AS peak_score,
    min(avg_temp) AS min_temp,
    max(avg_temp) AS max_temp
FROM (
    SELECT *, window_start - to_hours(row_number() OVER (PARTITION BY equipment_id ORDER BY window_start)) AS run
    FROM equipment_features
    WHERE is_temp_anomaly
)
GROUP BY equipment_id, run

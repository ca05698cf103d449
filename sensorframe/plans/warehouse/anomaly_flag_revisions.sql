-- uses: scores_by_run, equipment_features
SELECT
    equipment_id,
    window_start,
    earlier.avg_temp AS old_temp,
    later.avg_temp AS new_temp,
    score AS old_score,
    z_score_temp AS new_score,
    flag AS old_flag,
    is_temp_anomaly AS new_flag
FROM scores_by_run AS earlier
JOIN equipment_features AS later USING (equipment_id, window_start)
WHERE run_date = '2026-03-02' AND flag IS DISTINCT FROM is_temp_anomaly

-- uses: equipment_features
SELECT equipment_id, window_start, avg_temp, z_score_temp FROM equipment_features

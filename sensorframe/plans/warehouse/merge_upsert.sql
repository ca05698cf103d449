-- uses: equipment_features
SELECT * FROM equipment_features
UNION ALL BY NAME
SELECT * FROM feature_target ANTI JOIN equipment_features USING (equipment_id, window_start, window_end)

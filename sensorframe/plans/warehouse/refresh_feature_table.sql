-- uses: lake_to_curated_features
SELECT * FROM lake_to_curated_features
UNION ALL BY NAME
SELECT * FROM feature_target ANTI JOIN lake_to_curated_features USING (equipment_id, window_start, window_end)

-- uses: equipment_features
WITH repaired AS (SELECT * FROM equipment_features WHERE window_start::DATE BETWEEN '2026-02-27' AND '2026-02-28')
SELECT *, true AS was_backfilled FROM repaired
UNION ALL BY NAME
SELECT *, false AS was_backfilled FROM feature_target ANTI JOIN repaired USING (equipment_id, window_start, window_end)

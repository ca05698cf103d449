-- uses: fit_snapshot_rows
SELECT * EXCLUDE (run_date), run_date AS source_run
FROM (SELECT * FROM feature_target UNION ALL BY NAME SELECT * FROM fit_snapshot_rows)
QUALIFY row_number() OVER (PARTITION BY equipment_id, window_start, window_end ORDER BY run_date DESC NULLS LAST) = 1

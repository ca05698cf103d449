-- uses: loaded_rows
SELECT * EXCLUDE (run_date)
FROM loaded_rows
QUALIFY row_number() OVER (PARTITION BY equipment_id, window_start, window_end ORDER BY run_date DESC NULLS LAST) = 1

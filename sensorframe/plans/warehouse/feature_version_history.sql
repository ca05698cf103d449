-- uses: fit_snapshot_rows
WITH opened AS (
    SELECT *, (avg_temp, avg_psi, avg_rpm, avg_vib, z_score_temp, is_temp_anomaly) AS content
    FROM fit_snapshot_rows
    WINDOW in_order AS (PARTITION BY equipment_id, window_start, window_end ORDER BY run_date)
    QUALIFY content IS DISTINCT FROM lag(content) OVER in_order
)
SELECT
    * EXCLUDE (run_date, content),
    run_date AS valid_from,
    lead(run_date) OVER (PARTITION BY equipment_id, window_start, window_end ORDER BY run_date) AS valid_to
FROM opened

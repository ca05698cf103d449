-- uses: snapshot_checks, loaded_rows
WITH shown AS (
    SELECT 'sensor_features_staging' AS table_name, * FROM curated_snapshots
    UNION ALL BY NAME
    SELECT 'sensor_features' AS table_name, loads.run_date, loaded_rows.* EXCLUDE (run_date)
    FROM snapshot_checks AS loads
    JOIN loaded_rows ON loaded_rows.run_date IS NULL OR loaded_rows.run_date <= loads.run_date
    QUALIFY row_number() OVER (
        PARTITION BY loads.run_date, equipment_id, window_start, window_end ORDER BY loaded_rows.run_date DESC NULLS LAST
    ) = 1
)
SELECT
    run_date,
    table_name,
    window_start::DATE AS feature_date,
    count(*) AS row_count,
    count(DISTINCT equipment_id) AS machine_count,
    count(*) FILTER (is_temp_anomaly) AS anomaly_count,
    avg(avg_temp) FILTER (isfinite(avg_temp)) AS mean_temp
FROM shown
GROUP BY ALL

WITH compared AS (
    SELECT
        run_date,
        equipment_id,
        window_start,
        window_end,
        stored.equipment_id IS NULL AS is_new,
        concat_ws(
            ',',
            CASE WHEN offered.avg_temp IS DISTINCT FROM stored.avg_temp THEN 'avg_temp' END,
            CASE WHEN offered.avg_psi IS DISTINCT FROM stored.avg_psi THEN 'avg_psi' END,
            CASE WHEN offered.avg_rpm IS DISTINCT FROM stored.avg_rpm THEN 'avg_rpm' END,
            CASE WHEN offered.avg_vib IS DISTINCT FROM stored.avg_vib THEN 'avg_vib' END,
            CASE WHEN offered.z_score_temp IS DISTINCT FROM stored.z_score_temp THEN 'z_score_temp' END,
            CASE WHEN offered.is_temp_anomaly IS DISTINCT FROM stored.is_temp_anomaly THEN 'is_temp_anomaly' END
        ) AS changes
    FROM curated_snapshots AS offered
    LEFT JOIN feature_target AS stored USING (equipment_id, window_start, window_end)
    WHERE equipment_id IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
)
SELECT
    run_date,
    equipment_id,
    window_start,
    window_end,
    CASE
        WHEN count(*) > 1 THEN 'conflict'
        WHEN bool_or(is_new) THEN 'insert'
        WHEN max(changes) = '' THEN 'unchanged'
        ELSE 'update'
    END AS outcome,
    CASE WHEN outcome = 'update' THEN max(changes) END AS changed_columns
FROM compared
GROUP BY run_date, equipment_id, window_start, window_end

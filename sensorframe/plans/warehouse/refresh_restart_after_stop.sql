-- uses: lake_to_curated_features, refresh_feature_table
WITH attempts (stage_name, attempt, output_rows, is_merged) AS (
    VALUES
        ('transform', 1, NULL, false),
        ('transform', 2, (SELECT count(*) FROM lake_to_curated_features), false),
        ('stage', 1, NULL, false),
        ('stage', 2, (SELECT count(*) FROM lake_to_curated_features), false),
        ('merge', 1, NULL, false),
        ('merge', 2, (SELECT count(*) FROM refresh_feature_table), true)
),
targets AS (
    SELECT false AS is_merged, * FROM feature_target
    UNION ALL BY NAME
    SELECT true AS is_merged, * FROM refresh_feature_table
)
SELECT
    stage_name,
    attempt,
    attempt = 2 AS succeeded,
    output_rows,
    count(equipment_id) AS target_rows,
    count(*) FILTER (is_temp_anomaly) AS target_anomalies,
    coalesce(sum(avg_temp) FILTER (isfinite(avg_temp)), 0) AS target_temp_sum
FROM attempts
LEFT JOIN targets USING (is_merged)
GROUP BY ALL

-- uses: equipment_features
WITH machines AS (
    SELECT
        site_id,
        equipment_id,
        count(*) FILTER (is_temp_anomaly) AS anomaly_hours,
        count(z_score_temp) AS scored_hours,
        max(window_start) FILTER (is_temp_anomaly) AS last_anomaly,
        max(z_score_temp) AS peak_score
    FROM equipment_features
    JOIN equipment USING (equipment_id)
    WHERE site_id IS NOT NULL
    GROUP BY site_id, equipment_id
    HAVING anomaly_hours > 0
)
SELECT
    site_id,
    (row_number() OVER urgency)::INT AS site_rank,
    * EXCLUDE (site_id)
FROM machines
WINDOW urgency AS (PARTITION BY site_id ORDER BY anomaly_hours DESC, last_anomaly DESC, equipment_id)
QUALIFY site_rank <= 3

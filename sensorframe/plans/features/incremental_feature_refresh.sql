-- uses: equipment_features, readings
SELECT *
FROM equipment_features
JOIN (
    SELECT
        equipment_id,
        window_start,
        CASE
            WHEN min(arrived_at) >= '2026-03-03T00:00:00Z' THEN 'new'
            WHEN max(arrived_at) < '2026-03-03T00:00:00Z' THEN 'old'
            ELSE 'amended'
        END AS hour_status
    FROM readings
    GROUP BY ALL
) USING (equipment_id, window_start)

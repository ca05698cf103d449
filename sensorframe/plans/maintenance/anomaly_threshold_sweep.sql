-- uses: breakdowns, equipment_features
WITH thresholds AS (SELECT list(half / 2) AS levels FROM range(2, 9) AS halves (half)),
hours AS (
    SELECT
        unnest((SELECT levels FROM thresholds)) AS threshold,
        round(z_score_temp, 6) AS score,
        EXISTS (
            SELECT 1 FROM breakdowns
            WHERE breakdowns.equipment_id = equipment_features.equipment_id
                AND started_at >= window_end
                AND started_at < window_end + INTERVAL 6 HOUR
        ) AS is_positive
    FROM equipment_features
    WHERE z_score_temp IS NOT NULL
)
SELECT
    threshold,
    count(*) FILTER (score > threshold AND is_positive) AS true_alerts,
    count(*) FILTER (score > threshold AND NOT is_positive) AS false_alerts,
    count(*) FILTER (score <= threshold AND is_positive) AS missed_hours,
    count(*) FILTER (score <= threshold AND NOT is_positive) AS quiet_hours,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(true_alerts + missed_hours, 0) AS alert_recall
FROM (SELECT unnest(levels) AS threshold FROM thresholds)
LEFT JOIN hours USING (threshold)
GROUP BY threshold

-- uses: equipment_features
SELECT
    CASE grouping(site_id, kind) WHEN 0 THEN 'site_kind' WHEN 1 THEN 'site' ELSE 'fleet' END AS grain,
    window_start::DATE AS event_date,
    site_id,
    kind,
    count(DISTINCT equipment_id) AS machine_count,
    count(*) AS machine_hours,
    count(is_temp_anomaly) AS scored_hours,
    count(*) FILTER (is_temp_anomaly) AS anomaly_hours,
    anomaly_hours / nullif(scored_hours, 0) AS anomaly_rate,
    avg(avg_temp) AS mean_temp,
    avg(avg_vib) AS mean_vib
FROM equipment_features
LEFT JOIN equipment USING (equipment_id)
GROUP BY event_date, ROLLUP (site_id, kind)

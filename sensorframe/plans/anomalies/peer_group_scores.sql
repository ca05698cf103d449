-- uses: hourly_vibrations
SELECT
    equipment_id,
    window_start,
    kind,
    avg_vib,
    count(*) OVER peers AS peer_count,
    avg(avg_vib) OVER peers AS peer_mean,
    CASE
        WHEN peer_count >= 3 AND stddev_samp(avg_vib) OVER peers >= 1e-9
        THEN abs(avg_vib - peer_mean) / stddev_samp(avg_vib) OVER peers
    END AS z_score,
    z_score > 2.0 AS is_anomaly
FROM hourly_vibrations
JOIN equipment USING (equipment_id)
WHERE kind IS NOT NULL
WINDOW peers AS (
    PARTITION BY kind, window_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)

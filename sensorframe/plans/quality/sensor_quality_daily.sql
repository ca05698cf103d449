-- uses: measure_rows
SELECT
    equipment_id,
    folder_date,
    measure,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS missing_count,
    count(*) FILTER (value BETWEEN low AND high) AS normal_count,
    count(*) FILTER (value >= low + high) AS spike_count,
    count(*) FILTER (value NOT BETWEEN low AND high AND value < low + high) AS off_band_count
FROM measure_rows
JOIN (
    VALUES ('temp', 80, 90), ('psi', 2800, 3200), ('rpm', 1750, 1850), ('vib', 40, 60)
) AS bands (measure, low, high) USING (measure)
GROUP BY equipment_id, folder_date, measure

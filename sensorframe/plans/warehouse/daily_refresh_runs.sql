-- Each run has all hours of the run before, so the target always equals the latest staging table.
-- uses: scores_by_run
SELECT
    runs.run_date,
    count(today.equipment_id) AS rows_staged,
    count(today.equipment_id) - count(stored.equipment_id) AS rows_inserted,
    count(stored.equipment_id) AS rows_updated,
    count(stored.equipment_id) FILTER (today.flag IS DISTINCT FROM stored.flag) AS flags_changed,
    count(today.equipment_id) AS target_rows,
    count(*) FILTER (today.flag) AS target_anomalies
FROM (VALUES (DATE '2026-03-02'), (DATE '2026-03-03'), (DATE '2026-03-04')) AS runs (run_date)
LEFT JOIN scores_by_run AS today ON today.run_date = runs.run_date
LEFT JOIN scores_by_run AS stored
    ON stored.run_date = runs.run_date - 1
    AND stored.equipment_id = today.equipment_id
    AND stored.window_start = today.window_start
GROUP BY runs.run_date

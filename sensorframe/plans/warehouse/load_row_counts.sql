-- uses: snapshot_checks, loaded_rows
WITH visits AS (
    SELECT
        run_date,
        row_number() OVER (PARTITION BY equipment_id, window_start, window_end ORDER BY run_date NULLS FIRST) AS visit
    FROM loaded_rows
),
loads AS (
    SELECT snapshot_checks.*, count(*) FILTER (visit > 1) AS rows_updated, count(*) FILTER (visit = 1) AS rows_inserted
    FROM snapshot_checks
    LEFT JOIN visits USING (run_date)
    GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM feature_target) + sum(rows_inserted) OVER (ORDER BY run_date))::BIGINT AS target_rows
FROM loads

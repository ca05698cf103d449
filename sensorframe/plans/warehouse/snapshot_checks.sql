-- Each snapshot's size, the flaws in its keys, and whether it may be loaded.
SELECT
    run_date,
    sum(copies)::BIGINT AS rows_staged,
    coalesce(sum(copies) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (is_whole AND copies > 1) AS repeated_keys,
    bool_and(is_whole AND copies = 1) AS accepted
FROM (
    SELECT
        run_date,
        equipment_id IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL AS is_whole,
        count(*) AS copies
    FROM curated_snapshots
    GROUP BY run_date, equipment_id, window_start, window_end
)
GROUP BY run_date

-- The temperature scores as each of three daily runs finds them, from the rows that had arrived by then.
-- uses: readings
WITH means AS (
    SELECT run_date, equipment_id, window_start, avg(engine_temp) AS avg_temp
    FROM (VALUES (DATE '2026-03-02'), (DATE '2026-03-03'), (DATE '2026-03-04')) AS runs (run_date)
    JOIN readings ON arrived_at < run_date::TIMESTAMPTZ
    GROUP BY ALL
),
filled AS (
    SELECT
        * EXCLUDE (avg_temp),
        last_value(avg_temp IGNORE NULLS) OVER (PARTITION BY run_date, equipment_id ORDER BY window_start) AS avg_temp
    FROM means
)
SELECT
    *,
    CASE
        WHEN stddev_samp(avg_temp) OVER machine >= 1e-9
        THEN abs(avg_temp - avg(avg_temp) OVER machine) / stddev_samp(avg_temp) OVER machine
    END AS score,
    score > 2.0 AS flag
FROM filled
WINDOW machine AS (PARTITION BY run_date, equipment_id)

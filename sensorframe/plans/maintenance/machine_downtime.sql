-- Every start, end and midnight cuts the time line; each piece between two cuts is covered wholly or not at all.
WITH stops AS (
    SELECT equipment_id, order_type, started_at, coalesce(ended_at, '2026-03-04T00:00:00Z') AS ended_at
    FROM maintenance_orders
),
cuts AS (
    SELECT equipment_id, TIMESTAMPTZ '2026-02-25T00:00:00Z' + to_days(unnest(range(8))) AS since FROM equipment
    UNION
    SELECT equipment_id, unnest([started_at, ended_at]) FROM stops SEMI JOIN equipment USING (equipment_id)
),
pieces AS (
    SELECT
        *,
        epoch_us(lead(since) OVER (PARTITION BY equipment_id ORDER BY since)) - epoch_us(since) AS micros,
        (
            SELECT list(order_type) FROM stops
            WHERE stops.equipment_id = cuts.equipment_id AND started_at <= since AND since < ended_at
        ) AS covered_by
    FROM cuts
)
SELECT
    equipment_id,
    since::DATE AS report_date,
    coalesce(sum(micros) FILTER (covered_by IS NOT NULL), 0) / 1e6 AS down_seconds,
    coalesce(sum(micros) FILTER (list_contains(covered_by, 'breakdown')), 0) / 1e6 AS unplanned_seconds,
    1 - down_seconds / 86400 AS availability
FROM pieces
WHERE report_date BETWEEN '2026-02-25' AND '2026-03-03'
GROUP BY equipment_id, report_date

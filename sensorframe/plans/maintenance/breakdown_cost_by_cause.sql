-- uses: breakdowns, breakdown_warning_lead_time
WITH events AS (
    SELECT
        equipment_id,
        arg_max(cause, order_id) AS cause,
        max(epoch_us(ended_at) - epoch_us(started_at)) FILTER (ended_at >= started_at) / 3.6e9 AS hours,
        bool_or(warning_hours > 0) AS was_warned
    FROM breakdowns
    JOIN breakdown_warning_lead_time USING (order_id, equipment_id, started_at)
    GROUP BY equipment_id, started_at
)
SELECT
    kind,
    cause,
    count(*) AS breakdown_count,
    count(*) FILTER (was_warned) AS warned_count,
    coalesce(sum(hours), 0) AS repair_hours,
    coalesce(sum(hours) FILTER (was_warned), 0) AS warned_repair_hours,
    avg(hours) AS mean_repair_hours
FROM events
LEFT JOIN equipment USING (equipment_id)
GROUP BY ALL

-- uses: readings
WITH judged AS (
    SELECT
        *,
        (epoch_us(event_time) - epoch_us(arrived_at)) / 3.6e9 AS offset_hours,
        CASE WHEN offset_hours > 5 / 60 THEN 'ahead' WHEN offset_hours < -365 * 24 THEN 'reset' END AS fault
    FROM readings
)
SELECT
    equipment_id,
    feed,
    fault,
    count(*) AS row_count,
    min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival,
    max(offset_hours) AS least_offset_hours
FROM judged
WHERE fault IS NOT NULL
GROUP BY ALL

-- uses: readings
WITH times AS (SELECT DISTINCT equipment_id, feed, event_time FROM readings),
gaps AS (
    SELECT
        equipment_id,
        feed,
        event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY equipment_id, feed ORDER BY event_time) AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM times
    QUALIFY gap_seconds > if(feed = 'log', 600, 100)
)
SELECT gaps.*, coalesce(other.event_time < gap_end, false) AS other_feed_alive
FROM gaps
ASOF LEFT JOIN times AS other
    ON other.equipment_id = gaps.equipment_id
    AND other.feed = if(gaps.feed = 'log', 'vibration', 'log')
    AND other.event_time > gap_start

-- uses: readings
WITH days AS (SELECT equipment_id, DATE '2026-02-25' + unnest(range(7))::INT AS event_date FROM equipment),
expected AS (SELECT *, unnest(['log', 'vibration']) AS feed, unnest([60, 10]) AS step FROM days)
SELECT
    equipment_id,
    event_date,
    feed,
    (86400 // step)::BIGINT AS expected_slots,
    count(DISTINCT epoch_us(event_time) // (step * 1000000)) AS seen_slots,
    count(event_time) - seen_slots AS surplus_rows,
    seen_slots / expected_slots AS completeness
FROM expected
LEFT JOIN (SELECT *, event_time::DATE AS event_date FROM readings) USING (equipment_id, event_date, feed)
GROUP BY equipment_id, event_date, feed, step

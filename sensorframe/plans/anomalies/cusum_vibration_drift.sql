-- uses: hourly_vibrations
WITH sums AS (
    SELECT
        *,
        list_reduce(so_far, lambda total, value: greatest(0, total + value - 55), 0::DOUBLE) AS rising,
        list_reduce(so_far, lambda total, value: greatest(0, total + 45 - value), 0::DOUBLE) AS falling
    FROM (
        SELECT *, list(avg_vib) OVER (PARTITION BY equipment_id ORDER BY window_start) AS so_far FROM hourly_vibrations
    )
)
SELECT
    equipment_id,
    window_start,
    avg_vib,
    if(rising < 1e-9, 0, rising) AS upper_sum,
    if(falling < 1e-9, 0, falling) AS lower_sum,
    greatest(rising, falling) > 20 AS is_alarm
FROM sums

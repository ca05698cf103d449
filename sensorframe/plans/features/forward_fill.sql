-- uses: hourly_means
SELECT equipment_id, window_start, last_value(COLUMNS('avg_.*') IGNORE NULLS) OVER so_far
FROM hourly_means
WINDOW so_far AS (PARTITION BY equipment_id ORDER BY window_start)

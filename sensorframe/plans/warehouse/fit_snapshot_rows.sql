-- The distinct snapshot rows with a whole key that no other row of their snapshot contradicts.
SELECT *
FROM (SELECT DISTINCT * FROM curated_snapshots)
WHERE equipment_id IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY run_date, equipment_id, window_start, window_end) = 1

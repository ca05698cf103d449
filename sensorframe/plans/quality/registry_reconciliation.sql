-- uses: feed_rows
WITH heard AS (
    SELECT
        equipment_id,
        count(*) FILTER (feed = 'log') AS log_rows,
        count(*) FILTER (feed = 'vibration') AS vibration_rows
    FROM feed_rows
    WHERE equipment_id IS NOT NULL
    GROUP BY ALL
),
ids AS (
    SELECT
        *,
        equipment.equipment_id IS NOT NULL AS is_registered,
        translate(trim(equipment_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_id
    FROM heard
    FULL JOIN equipment USING (equipment_id)
),
matched AS (SELECT *, min(equipment_id) FILTER (is_registered) OVER (PARTITION BY plain_id) AS nearest_id FROM ids)
SELECT
    equipment_id,
    CASE
        WHEN is_registered THEN if(log_rows IS NULL, 'silent', 'reporting')
        ELSE if(nearest_id IS NULL, 'unknown', 'misspelt')
    END AS id_status,
    if(is_registered, equipment_id, nearest_id) AS registered_id,
    coalesce(log_rows, 0) AS log_rows,
    coalesce(vibration_rows, 0) AS vibration_rows
FROM matched

-- uses: equipment_features
WITH RECURSIVE flagged AS (
    SELECT site_id, equipment_id, window_start
    FROM equipment_features
    JOIN equipment USING (equipment_id)
    WHERE is_temp_anomaly
),
links AS (
    SELECT site_id, own.equipment_id, other.equipment_id AS partner
    FROM flagged AS own
    JOIN flagged AS other USING (site_id, window_start)
    WHERE own.equipment_id <> other.equipment_id
    GROUP BY ALL
    HAVING count(*) >= 2
),
reached AS (
    SELECT equipment_id, partner FROM links
    UNION
    SELECT reached.equipment_id, links.partner FROM reached JOIN links ON links.equipment_id = reached.partner
)
SELECT equipment_id, site_id, group_id, group_size, count(*) AS link_count
FROM links
JOIN (
    SELECT equipment_id, min(partner) AS group_id, count(*) AS group_size FROM reached GROUP BY equipment_id
) USING (equipment_id)
GROUP BY ALL

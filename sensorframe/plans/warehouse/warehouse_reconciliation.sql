-- uses: equipment_features
WITH versions AS (
    SELECT
        window_start,
        list(is_stored) AS sides,
        list([avg_temp, avg_psi, avg_rpm, avg_vib, z_score_temp, is_temp_anomaly::DOUBLE]) AS numbers
    FROM (
        SELECT true AS is_stored, * FROM feature_target
        UNION ALL BY NAME
        SELECT false AS is_stored, * FROM equipment_features
    )
    GROUP BY equipment_id, window_start, window_end
),
compared AS (
    SELECT
        *,
        list_bool_and([
            pair[1] IS NOT DISTINCT FROM pair[2] OR coalesce(abs(pair[1] - pair[2]) <= 1e-9, false)
            FOR pair IN list_zip(numbers[1], numbers[2])
        ]) AS agree
    FROM versions
)
SELECT
    window_start::DATE AS event_date,
    count(*) FILTER (len(sides) = 2 AND agree) AS current_hours,
    count(*) FILTER (len(sides) = 2 AND NOT agree) AS stale_hours,
    count(*) FILTER (sides = [false]) AS missing_hours,
    count(*) FILTER (sides = [true]) AS unbacked_hours,
    stale_hours + missing_hours > 0 AS needs_backfill
FROM compared
GROUP BY event_date

-- uses: hourly_vibrations
WITH lines AS (
    SELECT
        equipment_id,
        window_start::DATE AS event_date,
        count(*) AS hour_count,
        regr_slope(avg_vib, hour(window_start)) AS slope,
        regr_intercept(avg_vib, hour(window_start)) + slope * max(hour(window_start)) AS fitted_last
    FROM hourly_vibrations
    GROUP BY equipment_id, event_date
    HAVING count(*) >= 6
)
SELECT
    equipment_id,
    event_date,
    hour_count,
    if(abs(slope) < 1e-9, 0, slope) AS slope_per_hour,
    fitted_last,
    CASE WHEN fitted_last >= 60 THEN 0 WHEN slope_per_hour > 0 THEN (60 - fitted_last) / slope END AS hours_to_limit
FROM lines

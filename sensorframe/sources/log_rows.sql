-- Every row of the engine log, typed: invalid times and non-finite values are null.
SELECT
    CASE
        WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)')
        THEN try_cast(timestamp AS TIMESTAMPTZ)
    END AS event_time,
    timestamp AS timestamp_text,
    equipment_id,
    firmware,
    protocol,
    CASE WHEN isfinite(engine_temp_c) THEN engine_temp_c END AS engine_temp,
    CASE WHEN isfinite(hydraulic_psi) THEN hydraulic_psi END AS hydraulic_psi,
    CASE WHEN isfinite(rpm) THEN rpm END AS rpm,
    folder_date,
    arrived_at
FROM sensor_log

-- The means of each machine's log rows at one instant.
-- uses: readings
SELECT equipment_id, event_time, avg(engine_temp) AS engine_temp, avg(hydraulic_psi) AS hydraulic_psi, avg(rpm) AS rpm
FROM readings
WHERE feed = 'log'
GROUP BY equipment_id, event_time

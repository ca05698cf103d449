-- Every row of both feeds.
-- uses: log_rows, vibration_rows
SELECT 'log' AS feed, * FROM log_rows
UNION ALL BY NAME
SELECT 'vibration' AS feed, * FROM vibration_rows

-- The good lines of the current files of both formats.
-- uses: ingest_json_logs, ingest_csv_vibration
SELECT 'log' AS feed, * FROM ingest_json_logs
UNION ALL BY NAME
SELECT 'vibration' AS feed, * FROM ingest_csv_vibration

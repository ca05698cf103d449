-- uses: export_vibration_csv
SELECT
    partition_date AS folder_date,
    count(*) AS record_count,
    count(*) FILTER (equipment_id IS NULL) AS records_without_machine
FROM export_vibration_csv
GROUP BY ALL

-- Every delivered file with its feed, null for a stray one, and whether no later delivery replaced it.
SELECT
    *,
    CASE WHEN file_name LIKE '%.json' THEN 'log' WHEN file_name LIKE '%.csv' THEN 'vibration' END AS feed,
    file_id = max(file_id) OVER (PARTITION BY folder_date, file_name) AS is_current
FROM lake_files

-- uses: delivered_files, json_lines, csv_lines
WITH verdicts AS (SELECT file_id, is_good FROM json_lines UNION ALL SELECT file_id, is_good FROM csv_lines)
SELECT
    file_id,
    feed,
    CASE WHEN feed IS NULL THEN 'stray' WHEN is_current THEN 'current' ELSE 'replaced' END AS file_status,
    strlen(content) AS size_bytes,
    CASE WHEN feed IS NOT NULL THEN count(*) FILTER (is_good) END AS good_lines,
    CASE WHEN feed IS NOT NULL THEN count(*) FILTER (NOT is_good) END AS bad_lines
FROM delivered_files
LEFT JOIN verdicts USING (file_id)
GROUP BY file_id, feed, file_status, size_bytes

-- The lines of the delivered files that aren't blank.
-- uses: delivered_files
SELECT *
FROM (
    SELECT file_id, folder_date, feed, is_current, unnest(regexp_split_to_array(content, '\r?(\n|$)')) AS line
    FROM delivered_files
)
WHERE regexp_matches(line, '[^ \t\r]')

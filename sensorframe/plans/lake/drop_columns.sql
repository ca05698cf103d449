-- uses: flatten_metrics
SELECT * EXCLUDE (metadata, folder_date) FROM flatten_metrics

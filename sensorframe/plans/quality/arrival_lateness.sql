-- uses: feed_rows
SELECT
    feed,
    folder_date,
    count(*) AS row_count,
    count(*) FILTER (event_time IS NULL) AS no_time_rows,
    count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 7200) AS late_rows,
    count(*) FILTER (event_time::DATE <> folder_date) AS misfiled_rows,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay FROM feed_rows)
GROUP BY feed, folder_date

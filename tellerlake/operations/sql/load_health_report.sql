-- uses: run_log
SELECT schema_name, run_start_time::DATE AS run_day, count(*) AS runs,
    count(*) FILTER (comments = 'success') AS succeeded,
    count(*) FILTER (comments = 'failed') AS failed,
    count(*) FILTER (coalesce(comments, '') NOT IN ('success', 'failed')) AS unfinished,
    coalesce(sum(inserted_records) FILTER (comments = 'success' AND inserted_records > 0), 0)::BIGINT AS rows_inserted,
    quantile_disc(elapsed, 0.5) FILTER (elapsed >= 0) AS median_seconds,
    max(elapsed) FILTER (elapsed >= 0) AS max_seconds
FROM (SELECT *, date_diff('second', run_start_time, run_end_time) AS elapsed FROM run_log)
GROUP BY ALL

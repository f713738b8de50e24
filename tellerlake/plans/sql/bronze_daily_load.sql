-- uses: all_rows, layer_watermarks
SELECT filename, feed, drop_date AS file_date,
    if(is_done, 'skipped', 'loaded') AS outcome,
    count(*) FILTER (NOT is_done) AS inserted_records,
    drop_date + 1 AS next_run_date
FROM (SELECT *, filename IN (SELECT filename FROM file_status_events WHERE status = 'success') AS is_done FROM all_rows)
WHERE drop_date BETWEEN (SELECT watermark FROM layer_watermarks WHERE layer_name = 'bronze') AND DATE '2026-06-18'
GROUP BY ALL

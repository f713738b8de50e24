-- uses: feed_names, all_rows, all_deliveries
SELECT 'silver.' || f.feed AS target_table,
    (SELECT count(*) FROM all_rows r WHERE r.feed = f.feed AND r.drop_date = DATE '2026-06-18') AS staged_rows,
    count(*) FILTER (drop_date = DATE '2026-06-18' AND change <> 'unchanged') AS inserted_records,
    count(*) FILTER (drop_date = DATE '2026-06-18' AND change = 'changed') AS updated_records,
    count(*) FILTER (change = 'new') AS active_rows,
    count(*) FILTER (change <> 'unchanged') AS total_rows,
    'success' AS run_status
FROM feed_names f
LEFT JOIN all_deliveries d ON d.feed = f.feed AND drop_date <= DATE '2026-06-18'
GROUP BY f.feed

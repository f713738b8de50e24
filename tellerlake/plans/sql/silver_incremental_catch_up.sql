-- uses: layer_watermarks, all_deliveries
SELECT run_date,
    count(*) FILTER (drop_date = run_date) AS batch_keys,
    count(*) FILTER (drop_date = run_date AND change <> 'unchanged') AS inserted_records,
    count(*) FILTER (drop_date = run_date AND change = 'changed') AS updated_records,
    count(*) FILTER (change = 'new') AS active_rows,
    count(*) FILTER (change <> 'unchanged') AS total_rows,
    run_date + 1 AS next_run_date
FROM (
    SELECT unnest(generate_series(watermark, DATE '2026-06-18', INTERVAL 1 DAY))::DATE AS run_date
    FROM layer_watermarks
    WHERE layer_name = 'silver'
)
LEFT JOIN all_deliveries ON feed = 'account_customer' AND drop_date <= run_date
GROUP BY run_date

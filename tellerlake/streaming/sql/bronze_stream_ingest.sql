-- uses: transaction_rows
SELECT 'transactions_' || strftime(drop_date, '%Y%m%d') || '.parquet' AS src_file, drop_date AS src_date,
    if(drop_date < DATE '2026-06-16', 1, 3) AS ingest_run, count(*) AS row_count,
    count(DISTINCT transaction_id) AS transaction_count, coalesce(sum(cents), 0)::DECIMAL(28, 2) AS amount_total
FROM transaction_rows
GROUP BY drop_date

-- uses: current_transactions
WITH arrivals AS (
    SELECT t.transaction_date, min(r.drop_date) - t.transaction_date AS delay,
        count(DISTINCT r.drop_date) AS deliveries, max(r.drop_date) AS last_drop
    FROM current_transactions t JOIN raw_transactions r USING (transaction_id)
    WHERE t.transaction_date IS NOT NULL
    GROUP BY transaction_id, t.transaction_date
)
SELECT transaction_date, count(*) AS txn_count,
    count(*) FILTER (delay > 0) AS late_count,
    count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (deliveries > 1) AS resent_count,
    (list(delay ORDER BY delay))[(99 * count(*) + 99) // 100]::INT AS p99_delay,
    max(delay)::INT AS max_delay,
    max(last_drop) AS settled_on
FROM arrivals
GROUP BY transaction_date

-- uses: enrich_transactions, current_accounts
-- The mean is rounded in whole cents, because DuckDB's avg goes through a double.
SELECT account_id, transaction_date, account_type,
    count(*) AS total_transactions,
    try_cast(sum(amount) AS DECIMAL(18, 2)) AS total_amount,
    (sign(sum(amount)) * (((abs(sum(amount)) * 200)::HUGEINT + count(amount)) // (2 * count(amount)))::DECIMAL(30, 0)
        * 0.01)::DECIMAL(18, 2) AS avg_amount,
    max(amount) AS max_amount,
    count(*) FILTER (is_suspicious) AS suspicious_count,
    count(*) FILTER (amount > 50000) AS high_value_count,
    count(DISTINCT account_to) AS distinct_counterparties
FROM enrich_transactions JOIN current_accounts ON account_id = account_from
WHERE transaction_date IS NOT NULL
GROUP BY ALL

-- uses: current_transactions
SELECT account_from AS account_id, transaction_date, count(*) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount, count(*) FILTER (amount > 50000) AS high_value_count
FROM current_transactions
WHERE account_from IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL

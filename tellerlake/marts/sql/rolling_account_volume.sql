-- uses: current_transactions
SELECT d.account_from AS account_id, d.transaction_date, count(*) AS txn_count_30d,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS volume_30d, count(DISTINCT account_to) AS counterparties_30d
FROM (SELECT DISTINCT account_from, transaction_date FROM current_transactions) d
JOIN current_transactions t
    ON t.account_from = d.account_from AND t.transaction_date BETWEEN d.transaction_date - 30 AND d.transaction_date
GROUP BY ALL

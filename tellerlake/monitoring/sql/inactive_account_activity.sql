-- uses: account_sides, account_deliveries
SELECT account_id, status, count(*) AS txn_count, count(*) FILTER (account_id = account_from) AS sent_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (
    SELECT s.*, status
    FROM account_sides s JOIN account_deliveries a ON a.account_id = s.account_id AND drop_date <= transaction_date
    QUALIFY drop_date = max(drop_date) OVER (PARTITION BY transaction_id, s.account_id)
)
WHERE status IN ('Dormant', 'Closed')
GROUP BY account_id, status

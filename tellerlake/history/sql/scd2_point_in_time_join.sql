-- uses: current_transactions, account_deliveries
SELECT transaction_id, transaction_date, account_from, amount, account_type, status, balance,
    account_id IS NOT NULL AS matched
FROM current_transactions
LEFT JOIN account_deliveries a ON account_id = account_from AND a.drop_date <= transaction_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY a.drop_date DESC) = 1

-- uses: current_transactions
SELECT transaction_id, account_from, account_to, transaction_timestamp AS sent_at, amount
FROM current_transactions
WHERE transaction_timestamp IS NOT NULL AND amount > 0 AND account_from <> account_to

-- uses: current_transactions, owner_of_account, current_customers
SELECT transaction_id, transaction_date, account_from, account_to, amount,
    sender.customer_id AS customer_from, receiver.customer_id AS customer_to, risk_score,
    coalesce(amount >= 100000 OR (amount > 50000 AND risk_score >= 80), false) AS is_suspicious
FROM current_transactions
LEFT JOIN owner_of_account sender ON sender.account_id = account_from
LEFT JOIN owner_of_account receiver ON receiver.account_id = account_to
LEFT JOIN current_customers known ON known.customer_id = sender.customer_id

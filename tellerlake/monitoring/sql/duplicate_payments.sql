-- uses: current_transactions, gateway_deliveries
WITH payments AS (
    SELECT 'core' AS source, transaction_id, account_from, account_to, transaction_date, amount, transaction_timestamp
    FROM current_transactions
    UNION ALL (
        SELECT 'gateway', payment_id::VARCHAR, account_from, account_to, transaction_date, amount, transaction_timestamp
        FROM gateway_deliveries QUALIFY drop_date = max(drop_date) OVER (PARTITION BY payment_id)
    )
)
SELECT * EXCLUDE (transaction_timestamp), first(source) OVER w AS original_source,
    first(transaction_id) OVER w AS original_id,
    count(*) OVER (PARTITION BY account_from, account_to, transaction_date, amount) AS group_size,
    date_diff('second', first(transaction_timestamp) OVER w, transaction_timestamp) AS seconds_after
FROM payments
WHERE account_from IS NOT NULL AND account_to IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
WINDOW w AS (
    PARTITION BY account_from, account_to, transaction_date, amount
    ORDER BY transaction_timestamp NULLS LAST, source, transaction_id
)
QUALIFY row_number() OVER w > 1

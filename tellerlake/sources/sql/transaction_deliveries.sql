-- uses: transaction_rows
SELECT DISTINCT
    transaction_id, booked_on AS transaction_date, sent_at AS transaction_timestamp, account_from, account_to,
    cents AS amount, currency, transaction_type, description, channel,
    md5(transaction_id) AS hash_pk,
    md5(concat_ws(',', t.transaction_date, t.transaction_timestamp, account_from, account_to, cents, currency,
        transaction_type, description, channel)) AS hash_diff,
    drop_date
FROM transaction_rows t
